"""Market basket analysis. A basket is the set of distinct products in one order."""
