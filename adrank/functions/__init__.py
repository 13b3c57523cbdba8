"""Column expressions for dates, ids, CSV fields and scores."""
