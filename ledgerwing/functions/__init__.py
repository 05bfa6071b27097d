"""Column expressions for clock times, dates and exact decimals, using built-in Spark functions."""
