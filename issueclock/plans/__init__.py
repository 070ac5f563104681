"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains
``<name>.parquet`` tables. It can also be a warehouse location or, for jobs that read only the
archive, a directory of hourly files. Any other arguments are optional keyword arguments. Jobs that
write tables accept a ``warehouse`` and default to a new one in the cluster's scratch directory.

Each job module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL. The
tests validate job output against those queries.
"""
