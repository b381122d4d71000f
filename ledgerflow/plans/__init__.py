"""Jobs over stored tables: each takes (spark, folder) and returns a DataFrame."""
