"""Predefined queries: functions that take ``(spark, data_dir)`` and run one operator or job on a data directory.

Jobs write to a new directory under ``spark.checkpoint.dir`` and return the stored result. Most queries have an
equivalent DuckDB reference query, named after them and not designed to scale; the tests check that the results match.
"""
