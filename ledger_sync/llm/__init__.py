"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as
empty, null ids pass through like any other id, rows with duplicate ids are each evaluated on their own text, other
columns are ignored regardless of name, and empty input produces empty output.
"""
