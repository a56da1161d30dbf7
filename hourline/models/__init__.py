"""Scalers and linear models that operate on moments (sufficient statistics) aggregated by Spark."""
