"""Estimation and forecasting models fitted to vote count data."""
