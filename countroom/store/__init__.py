"""Storage for loaded feeds: Parquet tables, views over them and database copies."""
