"""Data quality checks that find rows violating the declared constraints."""
