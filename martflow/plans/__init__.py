"""Batch jobs.

A job is a function ``job(spark, source)`` that reads input tables from the ``source`` directory and
returns a DataFrame. Jobs that write tables also take ``target``, the lake's root directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
