"""Jobs: each function takes ``(spark, data_dir)``, reads the tables stored
there as Parquet, and returns the result as a lazy DataFrame.

Where a job's result can be stated in SQL, the module carries that
statement as a constant named ``<JOB>_SQL``, written for DuckDB over views
named ``movies``, ``ratings`` and ``raters``; the test suite compares the
job with it.
"""
