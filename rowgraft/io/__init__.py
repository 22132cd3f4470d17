"""I/O for CSV files, Parquet tables, databases and the shared working directory."""
