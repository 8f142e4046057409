"""Batch jobs that write tables to the store.

Each job has an entry point ``job(spark, source_dir, store_dir=None)`` that returns its report.
A job first loads any upstream tables missing from the store. Without ``store_dir``, it does a
trial run in a new directory under ``spark.checkpoint.dir``.
"""
