"""Readers: stored tables, landed payloads, archives and end-of-day reports."""
