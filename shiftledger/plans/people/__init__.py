"""Registration and data privacy jobs for persons, employees and clients."""
