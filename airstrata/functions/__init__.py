"""Column expressions for timestamp parsing, strict JSON Lines parsing and text normalization."""
