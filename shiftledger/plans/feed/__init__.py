"""Apply a feed of mixed request kinds in batch, with the same result as sequential processing."""
