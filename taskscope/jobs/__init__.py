"""Jobs: named queries that read the audit tables from a folder and return a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet file
per table (``task.parquet``, ``variable_log.parquet``, ...). Jobs that must
store results write them under the shared checkpoint folder of the session
(``spark.checkpoint.dir``) and return what they stored.
"""
