"""Data quality reports: profiling of the raw extracts and row-level reconciliation."""
