"""Data sources and sinks: extracts, delivered files, lake tables, scratch storage and SQL databases."""
