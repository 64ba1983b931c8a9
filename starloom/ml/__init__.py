"""Clustering and binary classification with Spark ML."""

SEED = 42
