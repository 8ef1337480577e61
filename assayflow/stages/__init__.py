"""Estimators and models implemented as `pyspark.ml` pipeline stages."""
