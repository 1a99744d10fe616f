"""Metrics for the delivery dashboard: its panels and the insights derived from them."""
