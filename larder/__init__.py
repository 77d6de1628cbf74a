"""larder: a Spark-native warehouse for food-delivery analytics.

Raw restaurant orders, a customer survey, an app clickstream and product reviews are
cleaned into a small dimensional warehouse (six dimensions, three facts) and reported on
through a set of marts and dashboard queries.  Every job is a DataFrame plan: scans are
pruned Parquet or CSV reads, keys are assigned without single-task windows, skewed
lookups split hot keys off to a broadcast, and loads check keys and limits before they
replace any table.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
