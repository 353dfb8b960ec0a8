"""Purchase models and feature selection."""
