"""Column expressions: parsing, time handling, bands and formatting."""
