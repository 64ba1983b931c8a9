"""Data ingestion: file feeds, incremental loads, slowly changing dimensions and raw table audits."""
