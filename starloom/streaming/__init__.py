"""Structured Streaming jobs that ingest Parquet files from landing directories.

Rows can arrive arbitrarily late and be redelivered at any time, so no watermark could safely evict operator state.
The queries are therefore stateless: processed IDs and running aggregates are stored in warehouse tables, and each
micro-batch is applied idempotently, so replaying it after a restart does not double-count.
"""
