"""Batch jobs.

Each job consists of a parameterized DataFrame transformation and a `(spark, data_dir)` entry point
that runs it with default settings on the tables in a data directory.
"""
