"""PySpark jobs for a retail sales warehouse and its reports."""

__version__ = "0.1.0"
