"""Runnable jobs over a folder of landed tables.

Every job takes the SparkSession and the folder holding the tables (plus its own
parameters) and returns its result as a DataFrame. Jobs that publish or store
results also write them, under the shared folder named by spark.checkpoint.dir.
"""
