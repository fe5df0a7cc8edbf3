"""Reading and writing tables: Parquet inputs, API pages, CSV, snapshots."""
