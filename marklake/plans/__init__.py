"""Jobs: each reads a register folder and returns the DataFrame of one query."""
