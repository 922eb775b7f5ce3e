"""Built-in jobs that run on a data directory.

Every job takes a SparkSession and the directory of input tables (see `sources.logs`) and returns a
DataFrame. Jobs that persist data also take a `work_dir`: reuse it to resume or update their
tables, or omit it to create a new directory under `spark.checkpoint.dir`.
"""
