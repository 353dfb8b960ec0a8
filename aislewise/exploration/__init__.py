"""Funnel and user segment tables for exploratory analysis."""
