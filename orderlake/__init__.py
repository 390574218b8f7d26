"""Order analytics on Spark: ingest shop tables, clean them, build marts,
check data quality, maintain tables and generate test data."""

__version__ = "0.1.0"
