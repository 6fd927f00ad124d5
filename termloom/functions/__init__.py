"""Column expressions for source tables, codes, text and dates."""
