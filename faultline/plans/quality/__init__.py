"""Data quality checks for diagnosing count discrepancies in incoming data and stored tables."""
