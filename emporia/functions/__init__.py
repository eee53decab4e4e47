"""Column expressions: JSON parsing, calendar columns, integer and decimal
reading."""
