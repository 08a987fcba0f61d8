"""Readers and writers for datasets, sales files, holiday files, stored tables and SQL databases."""
