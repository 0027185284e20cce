"""Column-level expressions (parsing, cleaning, presentation)."""
