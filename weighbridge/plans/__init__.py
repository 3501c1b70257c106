"""Batch jobs, organized into one package per dataset.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output
also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each package's ``sql`` directory contains plain SQL equivalents that the tests compare the jobs against.
"""
