"""Predefined queries: functions that take a SparkSession and an input directory and return a DataFrame.

They run the plans and jobs against the tables in `data_dir`, which they never modify. If a query's job
writes data, the query creates a new warehouse under `spark.checkpoint.dir` and reads its result back from there.
"""
