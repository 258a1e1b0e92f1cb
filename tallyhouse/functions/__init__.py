"""Column expressions for raw string parsing, dates, monetary calculations and CSV text."""
