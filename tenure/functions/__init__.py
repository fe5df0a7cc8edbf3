"""Column-level helpers: time parsing and arithmetic, names, null handling."""
