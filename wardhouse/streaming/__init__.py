"""Structured Streaming jobs that process the admissions feed."""
