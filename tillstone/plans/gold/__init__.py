"""Silver to Gold: the sales star schema and its two aggregate tables."""
