"""Structured Streaming jobs that keep stored tables current between full refreshes."""
