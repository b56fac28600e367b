"""Batch jobs.

Each job takes a SparkSession and ``source``, the input table directory, and returns its result as a DataFrame. Jobs
that write tables also take ``output``, the warehouse directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
