"""Column expressions: typed measures, content-hash keys, cleaning rules and names."""
