"""Column functions: JSON value access, coercion, validation and scalar helpers."""
