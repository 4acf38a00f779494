"""Client orders: creation, amendment, deletion and fill rate reporting."""
