"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the tables listed in ``sources.data_folder``. A query that runs a job gives
it a new ``Workspace`` to write to and returns the job's stored output.

Each module has a companion ``*_sql`` module with reference queries in DuckDB SQL, written for
clarity rather than scale. The tests compare the results of the two.
"""
