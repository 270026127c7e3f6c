"""Column expressions: text cleaning, cell parsing and ratios."""
