"""Reports on the change feed and the impact of applying it."""
