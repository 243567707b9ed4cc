"""Baselines, forecasts and classifiers learned from logs and stored statistics."""
