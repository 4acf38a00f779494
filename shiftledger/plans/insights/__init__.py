"""Approximate aggregates and machine learning models for planning, quoting and review."""
