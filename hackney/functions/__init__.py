"""Column expressions: time, rounding and geometry."""
