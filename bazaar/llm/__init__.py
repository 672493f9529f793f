"""Operators for preparing text and embedding collections that train language models."""
