"""Data profiling and data quality diagnostics for raw extracts."""
