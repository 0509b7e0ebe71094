"""Structured Streaming versions of the trace analyses."""
