"""Evaluation metrics, curves and leaderboards for model predictions."""
