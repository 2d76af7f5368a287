"""Column expressions for parsing the raw log formats."""
