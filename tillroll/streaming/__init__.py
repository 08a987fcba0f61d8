"""Structured Streaming jobs that keep stored tables up to date and can be safely stopped at any point."""
