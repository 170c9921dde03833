"""Source readers for Parquet tables, CSV files, weather API responses and the order database."""
