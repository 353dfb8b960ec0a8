"""Per-user and per-category features derived from events."""
