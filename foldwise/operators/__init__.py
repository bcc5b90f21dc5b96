"""Reusable DataFrame transformations and estimators."""
