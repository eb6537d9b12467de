"""Batch jobs, organized by domain.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept a
``warehouse``, which defaults to an empty warehouse in the shared scratch directory.
The DataFrame transformations that make up the jobs are also public.
"""
