"""Bronze to Silver: cast and deduplicate raw rows, apply data quality rules and quarantine invalid rows."""
