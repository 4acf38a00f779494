"""Staffing, timesheet and billing jobs for Apache Spark."""
