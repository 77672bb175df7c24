"""Gold to serving: strictly typed tables with primary keys, in the lake or in a SQL database."""
