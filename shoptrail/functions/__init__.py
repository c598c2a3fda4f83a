"""Column expressions for the shop's text formats, using only built-in Spark functions."""
