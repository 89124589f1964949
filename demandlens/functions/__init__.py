"""Column expressions for cleaning export text: numbers, dates, attributes."""
