"""Readers for the order database and its exports, and storage for lake tables."""
