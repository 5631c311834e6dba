"""Fit, validate, store and apply one model per target."""
