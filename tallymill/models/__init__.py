"""Scoring and forecasting models, fitted with MLlib on features built from Spark aggregations."""
