"""Data sources and sinks: the event archive, table files, the warehouse and scratch storage."""
