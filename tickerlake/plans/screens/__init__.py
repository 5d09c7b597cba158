"""Screen jobs."""
