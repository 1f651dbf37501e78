"""Storage inventory reports and maintenance jobs."""
