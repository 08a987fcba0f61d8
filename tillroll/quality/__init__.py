"""Data quality checks for source files, raw rows and stored tables."""
