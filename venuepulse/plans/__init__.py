"""Runnable plans: each query or job of the service, given a folder of tables.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that store
tables write below the session's ``spark.checkpoint.dir``.
"""
