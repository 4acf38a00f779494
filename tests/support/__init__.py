"""Test data and reference implementations for verifying the jobs."""
