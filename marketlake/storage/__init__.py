"""Storage layer: Parquet tables and logs, the file mirror, and exports."""
