"""Jobs that correct payroll entries and propagate totals to other tables."""
