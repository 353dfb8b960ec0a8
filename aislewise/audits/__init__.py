"""Data-quality checks for event tables, user tables and joins between them."""
