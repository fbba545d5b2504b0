"""Models trained on historical failure data."""
