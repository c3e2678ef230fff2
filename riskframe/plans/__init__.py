"""Batch jobs over the lender's tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB reference queries, which the tests compare against.
"""
