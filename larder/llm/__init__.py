"""Operators that prepare text for training language models.

Each module holds one operator; every operator takes DataFrames and returns a DataFrame,
so the operators can be chained or used alone.  Nothing else in the library imports this
subpackage.
"""
