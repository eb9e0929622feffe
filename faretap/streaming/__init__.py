"""Structured Streaming versions of the cleaning and the reports."""
