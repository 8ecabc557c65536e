"""Column expressions and vectorised statistical helpers."""
