"""Data quality checks for the raw tables of both leagues."""
