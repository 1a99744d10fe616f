"""The silver layer: the current state and the history of the source tables, derived from bronze."""
