"""Keyed writes to Parquet tables: insert-ignore, column-wise upsert, schema evolution, CSV exports."""
