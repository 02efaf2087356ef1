"""Column expressions: names, paths, labels, times and CSV text."""
