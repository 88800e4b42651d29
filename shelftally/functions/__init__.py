"""Column expressions for type coercion, header normalization, months and exact money arithmetic."""
