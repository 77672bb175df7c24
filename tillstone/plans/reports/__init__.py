"""Sales, customer and product reports on the Gold star schema. Each accepts stored or derived DataFrames."""
