"""Data quality checks for issues the load silently ignores in the feed, staging tables and ledgers."""
