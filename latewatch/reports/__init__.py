"""Vendor management and logistics reports that provide more detail than the dashboard."""
