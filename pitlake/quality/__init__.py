"""Data quality checks to run before and after a load."""
