"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package.  Every operator takes
DataFrames and column names, works on whole texts and whole tables, and
leaves partitioning, shuffles and retries to Spark.
"""
