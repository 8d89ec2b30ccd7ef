"""Forecasting, classification and clustering."""
