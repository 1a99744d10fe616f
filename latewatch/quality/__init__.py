"""Data quality rules, profiling and reconciliation for the source tables."""
