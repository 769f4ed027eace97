"""Forecasting, scoring and estimation models fitted on the staged tables."""
