"""The jobs.  Each takes ``(spark, folder)``, reads the tables it needs from the
Parquet files of ``folder`` and returns its result as a DataFrame.

Jobs with an exact answer keep a DuckDB statement of that answer beside them
(upper-case ``*_SQL`` constants over views named after the tables); the test
suite runs both and compares.
"""
