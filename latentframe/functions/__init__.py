"""Column expressions for text, vectors and metrics, plus executor-side Arrow conversions."""
