"""Operators that turn raw text and web pages into training data.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to the stored tables.  Nothing outside this package imports it.
"""
