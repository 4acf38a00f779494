"""The order audit trail: change log queries, point-in-time reconstruction and integrity checks."""
