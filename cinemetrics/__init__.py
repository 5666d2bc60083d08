"""cinemetrics: ratings analytics on Spark.

A library of DataFrame operators and batch/streaming jobs over a film
catalogue (``movies``), the ratings users give films (``ratings``) and the
list of known raters (``raters``).  Every operator takes DataFrames and
returns a lazy DataFrame, so Catalyst plans the whole query: filters and
column pruning reach the Parquet scan, aggregations run map-side first, and
joins are planned by Spark's size-checked broadcast or sort-merge strategy.
"""

__version__ = "0.1.0"
