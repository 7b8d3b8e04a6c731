"""Generic distributed operators that are independent of the admissions domain."""
