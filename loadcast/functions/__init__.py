"""Column expressions and other small helpers that do not trigger a shuffle."""
