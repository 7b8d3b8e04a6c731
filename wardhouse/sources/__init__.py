"""Readers and writers for input tables, CSV extracts, committed tables, reports and JDBC."""
