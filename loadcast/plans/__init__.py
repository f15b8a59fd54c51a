"""Batch jobs and reports.

Each takes a Spark session and the directory of landed tables and returns its result. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent DuckDB queries, which the tests use as reference implementations.
"""
