"""Column expressions and projections that need no shuffle and start no job."""
