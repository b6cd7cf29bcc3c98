"""Column expressions, record schemas and the binary record codec."""
