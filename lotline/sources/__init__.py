"""Readers, writers and stored tables for any Spark-supported file system."""
