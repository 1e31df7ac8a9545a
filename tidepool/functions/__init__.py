"""Column-level building blocks: time arithmetic, line parsing, tokenizing and rendering."""
