"""The Parquet warehouse: writing, browsing, exporting and maintaining stored readings."""
