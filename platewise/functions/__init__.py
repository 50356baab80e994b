"""Column rules: name keys, number readings, JSON typing and display text."""
