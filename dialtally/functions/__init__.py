"""Column functions. All are native Spark expressions that return null on invalid input."""
