"""Data quality checks for the ride feed and its downstream tables."""
