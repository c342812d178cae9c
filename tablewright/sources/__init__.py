"""DataFrame sources: Parquet tables, web pages, workbooks, HTTP services and synthetic data."""
