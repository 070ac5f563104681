"""Issue event analytics on Spark: from hourly event archives to resolution-time models."""

__version__ = "0.1.0"
