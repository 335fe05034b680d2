"""Structured Streaming loads of landed order-line files."""
