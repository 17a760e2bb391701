"""Column-level building blocks (Spark SQL expressions only)."""
