"""Structured Streaming jobs.

Each job is a class that can run continuously (``start``, ``run``) or until all available input is
processed (``drain``). Functions that take ``(spark, data_dir)`` drain a job over the stored tables
in ``data_dir`` and return its published output.
"""
