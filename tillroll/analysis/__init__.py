"""Data profiling and reports over sales line items."""
