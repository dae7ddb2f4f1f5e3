"""Jobs that update the employee tables."""
