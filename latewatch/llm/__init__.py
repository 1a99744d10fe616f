"""Operators that turn raw text into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, or just a text column. Other columns may have
any name: they are ignored, or passed through unchanged by the operators that filter documents. Nothing else in the
library depends on this package.
"""
