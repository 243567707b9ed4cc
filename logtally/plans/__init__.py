"""Batch jobs that load, validate, roll up, export and maintain logs and statistics.

Functions that take ``(spark, data_dir)`` read the standard tables from ``data_dir``. Jobs that
write accept an ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``.
"""
