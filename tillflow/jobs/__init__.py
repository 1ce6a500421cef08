"""Runnable jobs: each takes a SparkSession and the root folder holding the
tables (``<root>/<table>.parquet``) and returns its result DataFrame.

Jobs that produce new tables write them under a fresh folder inside the
shared ``spark.checkpoint.dir`` and return what they read back, so a result
never depends on recomputing a long plan, and the input store is never
overwritten.
"""
