"""Data quality checks for completeness, validity and consistency."""
