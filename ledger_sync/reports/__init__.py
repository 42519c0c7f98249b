"""Accounting reports built from the ledgers and the latest staged documents."""
