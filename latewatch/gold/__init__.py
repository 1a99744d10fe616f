"""The gold layer: the two item-level fact tables and their dimensions and measures."""
