"""Structured Streaming forms of the ingestion and refresh jobs."""
