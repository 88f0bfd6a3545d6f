"""Column expressions for text parsing, exact price arithmetic and formatting."""
