"""Column expressions and small NumPy helpers used by the operators."""
