"""Incremental updates to the stored listings, ZIP directory and cleaned table."""
