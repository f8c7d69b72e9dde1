"""Column expressions and parameter arithmetic shared by all jobs."""
