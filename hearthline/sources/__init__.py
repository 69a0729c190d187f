"""Data I/O: declared schemas, Parquet, CSV, databases, and job outputs."""
