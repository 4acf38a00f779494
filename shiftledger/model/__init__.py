"""Declarative data model: tables, constraints, code lists and request kinds."""
