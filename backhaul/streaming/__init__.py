"""Structured Streaming versions of the jobs, reading Parquet files from landing directories.

Streams that maintain tables keep their state in those tables and use no watermark, so late data is never
dropped. Spark replays interrupted micro-batches, and every batch write is idempotent.
"""
