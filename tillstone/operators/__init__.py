"""Domain-agnostic DataFrame operators, all designed to handle heavily skewed keys."""
