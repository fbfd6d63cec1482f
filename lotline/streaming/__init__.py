"""Streaming jobs that consume the change feed and file deliveries.

Each job reads the unprocessed Parquet files of its input table, updates its outputs in
``destination`` and returns them. When rerun with the same destination, even after an interruption,
it resumes from its checkpoint without data loss or duplicates. With ``every="1 minute"`` it keeps
running at that trigger interval instead.

Late and duplicate changes can arrive with unbounded delay, so no job uses a watermark. State grows
with the feed and is therefore stored in RocksDB. Lookups run on each micro-batch as a static
DataFrame so that skewed keys can be counted and split.
"""
