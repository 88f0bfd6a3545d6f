"""Metric computation and formatting for the text reports."""
