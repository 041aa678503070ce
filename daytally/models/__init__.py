"""Models trained and scored on warehouse data."""
