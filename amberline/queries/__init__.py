"""Monitoring jobs and reports, as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` and is read-only. Stateful functions also take
a `state_dir`, where they read the state persisted by earlier jobs and write their own changes. If
it is omitted, they read the initial state from `data_dir` and write to a private working copy.

Queries that can be expressed in plain SQL have a reference implementation in `sql/<name>.sql`;
see `plain_sql`.
"""
