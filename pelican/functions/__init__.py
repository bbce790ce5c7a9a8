"""Column expressions used across the jobs. Each returns a Spark ``Column``."""
