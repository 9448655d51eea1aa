"""Data quality checks for the feeds and the stored history."""
