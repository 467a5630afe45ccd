"""Forecasting, classification and clustering models trained on the feed."""
