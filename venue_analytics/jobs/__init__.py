"""Runnable jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of catalogue tables (``<table>.parquet``); jobs that
publish tables write them under the session's shared checkpoint folder.
"""
