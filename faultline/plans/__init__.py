"""Batch jobs, grouped by subject area.

Each job has two forms: a composable function that implements the logic on DataFrames, and a
``(spark, data_dir)`` entry point, named after the job, that runs it on a data directory's tables.
"""
