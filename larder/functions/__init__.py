"""Column expressions: parsing and cleaning rules shared by the builders.

Every helper returns a ``Column`` built from Spark's own functions, so the rules run
inside whole-stage code generation with no Python in the data path.
"""
