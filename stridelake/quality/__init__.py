"""Data quality checks and their result tables."""
