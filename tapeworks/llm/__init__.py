"""Operators for preparing text corpora: filtering, deduplication, scoring, tokens and archives."""
