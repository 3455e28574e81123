"""Batch jobs, organized into one package per domain.

A job is a function of `(spark, data_dir)` that returns a DataFrame. Each package exports its jobs;
the underlying DataFrame transformations are defined alongside them and can be used on any input.
"""
