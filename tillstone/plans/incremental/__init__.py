"""Apply incremental updates to stored Silver and Gold tables without a full rebuild."""
