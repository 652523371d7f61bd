"""Jobs: each reads the raw inputs of a data folder, composes operators and returns a DataFrame."""
