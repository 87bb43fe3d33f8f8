"""Structured Streaming ingestion of arriving view-log files."""
