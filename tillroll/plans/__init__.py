"""End-to-end pipelines from source files to persisted tables and reports."""
