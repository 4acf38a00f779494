"""Jobs that assign employees to orders and prevent overlapping assignments."""
