"""NFL jobs."""
