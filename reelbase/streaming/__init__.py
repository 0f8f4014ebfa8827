"""Structured Streaming jobs: Silver, download status and hourly fetch counts."""
