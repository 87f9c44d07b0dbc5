"""Structured Streaming jobs that keep the hourly and latest-version tables current as files land."""
