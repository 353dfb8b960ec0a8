"""Reading and writing tables, CSV exports and small state files."""
