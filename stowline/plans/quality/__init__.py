"""Data quality checks on labels, constraints and data copies across all tables."""
