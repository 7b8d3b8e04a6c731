"""Star schema tables, constraints and the insert-only load that populates them."""
