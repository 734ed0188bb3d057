"""Batch jobs and reports over a directory of input tables.

Each takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write output also take an
``output_dir``, where they overwrite their own previous output; if it is omitted, they use a new temporary directory.

Each ``*_sql`` module is a plain DuckDB SQL reference implementation of the matching Spark module, and is not
designed to scale. The tests compare the Spark results against these queries.
"""
