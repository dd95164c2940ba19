"""Batch jobs and reports. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Jobs that write output take the target as an additional argument. If it is omitted, they write to a new
directory under ``spark.checkpoint.dir``, which acts as a dry run and leaves the dataset unchanged.
"""
