"""Table-level operators: column specs, flattening, keyed merges, skew-safe joins and checks."""
