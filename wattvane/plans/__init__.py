"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries pass source tables to the operators, models and jobs, and contain no business logic. Those that write
output take an ``out_dir``, which defaults to a new directory in the cluster's shared storage. Each module has a
matching ``*_sql`` module with the DuckDB reference SQL that the tests compare results against.
"""
