"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
also write output accept an `out_dir` and write to named subdirectories of it. If it is omitted,
they use a new directory under `spark.checkpoint.dir`.
"""
