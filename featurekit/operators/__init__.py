"""Reusable DataFrame operators: geometry, profiles, samples, encoders, models, metrics."""
