"""Predefined queries that run the jobs on a snapshot, a folder with one Parquet table per input.

Each query takes `(spark, folder)` and returns a DataFrame. Snapshots are read-only. Queries that
write use a new mirror and lake in the shared checkpoint directory, populated from the snapshot.

Where a query can be expressed in plain SQL, `sql/` contains a DuckDB reference implementation,
written independently of the Spark code. The tests compare the two results.
"""
