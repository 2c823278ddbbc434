"""Reading and writing cost data: Parquet tables, CSV exports, snapshots."""
