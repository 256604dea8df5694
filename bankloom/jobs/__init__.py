"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also accept a `target` warehouse, which defaults to a new directory under
the session's `spark.checkpoint.dir`. Each module lists its jobs in `JOBS`. The tests compare job
output against the reference SQL queries in `sql/`.
"""
