"""DataFrame operators not built into Spark. None requires a whole group to fit in one task."""
