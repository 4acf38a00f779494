"""Timesheet jobs: booking, data quality checks, repairs and payroll aggregation."""
