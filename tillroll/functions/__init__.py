"""Column expressions for dates, keys, amounts and CSV fields, using only built-in Spark functions."""
