"""Column expressions: weather codes, calendar features and weather indices."""
