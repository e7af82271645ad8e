"""Estimation, model fitting and forecasting."""
