"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

As in any path that Spark reads, glob characters in ``data_dir`` must be escaped with a backslash.
Jobs that write output take an ``output_dir``, which defaults to a new directory in the session's
shared scratch space. The ``*_sql`` modules provide equivalent queries in plain DuckDB SQL.
"""
