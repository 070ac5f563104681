"""Structured Streaming jobs that keep the warehouse and its live tables up to date."""
