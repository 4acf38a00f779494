"""Database-wide operations: loading, routine data quality checks, reports and extracts."""
