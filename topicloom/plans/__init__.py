"""End-to-end jobs and reports over a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write data also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB queries, which the tests compare against.
"""
