"""Text encoders, estimators and experiments, built from ``pyspark.ml`` stages."""
