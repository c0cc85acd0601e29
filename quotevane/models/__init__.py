"""Fitting, evaluating and explaining volatility models with MLlib."""
