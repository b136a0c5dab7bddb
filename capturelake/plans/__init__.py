"""Runnable jobs: each ``*_job(spark, tables_dir)`` reads raw tables and returns its result."""
