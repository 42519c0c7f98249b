"""DataFrame operators. They never modify stored tables, and take the timestamp and actor as arguments."""
