"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables defined in :mod:`tillcast.schemas`. Queries write any output
to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, a
matching ``*_SQL`` constant provides the DuckDB reference query, and the tests compare the two.
"""
