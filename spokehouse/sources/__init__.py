"""I/O for Parquet tables, feed services and relational databases."""
