"""Batch jobs. Each takes a SparkSession and the directory containing the input tables, and returns a DataFrame.

Jobs that write their result also take ``out``, a directory that must not already contain that result. If it is
omitted, they write to a new directory in the cluster's shared storage.
"""
