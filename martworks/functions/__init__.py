"""Column expressions for money, text and time, using only built-in Spark functions."""
