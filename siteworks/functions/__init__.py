"""Column expressions shared by the jobs (all built-in Spark functions)."""
