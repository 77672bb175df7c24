"""CSV ingestion into Bronze, driven by a control table, and reports on the delivered files."""
