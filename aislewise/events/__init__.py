"""Event log cleaning and deduplication."""
