"""Operators for preparing text and embedding tables as training data."""
