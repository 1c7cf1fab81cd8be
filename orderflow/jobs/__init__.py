"""Runnable jobs.  Each takes ``(spark, data_dir)``, where ``data_dir`` holds
the order feeds and lookups as Parquet tables (``<name>.parquet``), and
returns a lazy DataFrame."""
