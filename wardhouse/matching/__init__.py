"""Entity resolution for admissions, hospitals and people."""
