"""Baseball jobs."""
