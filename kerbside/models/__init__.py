"""Models trained on historical ride data."""
