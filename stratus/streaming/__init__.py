"""Incremental maintenance of bronze, silver and the daily table with Structured Streaming."""
