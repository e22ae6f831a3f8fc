"""Jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the stored tables as ``<name>.parquet``.
Jobs that must leave a table behind write it below the session's shared
folder (``spark.checkpoint.dir``) and return the written table.
"""
