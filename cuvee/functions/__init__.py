"""Column-level helpers: validity tests, grade bands and vector arithmetic."""
