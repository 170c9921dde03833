"""Forecasting, scoring and estimation models trained on warehouse data."""
