"""Data sources and sinks: the paginated API and Parquet storage."""
