"""Trend and seasonality models, fitted to any number of monthly series in one job."""
