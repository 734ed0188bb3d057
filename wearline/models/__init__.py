"""Gradient-boosted tree models for remaining useful life and wear state: training, tuning, scoring and explanation."""
