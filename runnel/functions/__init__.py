"""Column functions: tokenising, strict parsing, record formatting and time."""
