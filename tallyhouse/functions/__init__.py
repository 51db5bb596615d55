"""Column expressions shared across the warehouse, using only built-in Spark functions."""
