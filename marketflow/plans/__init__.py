"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result as a DataFrame.

Jobs that persist data take an `output_dir`. Rerunning with the same directory resumes or refreshes the existing
output. If it is omitted, a new directory under `spark.checkpoint.dir` is used.
"""
