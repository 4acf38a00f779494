"""Billing: revenue reports, invoicing, and reconciliation of invoices against lines and hours."""
