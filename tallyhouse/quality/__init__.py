"""Data-quality checks and repairs for the raw tables."""
