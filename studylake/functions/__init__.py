"""Column expressions. Each takes column names and uses built-in Spark functions only."""
