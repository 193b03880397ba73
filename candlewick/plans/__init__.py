"""Table builders, the all-at-once load, the stored jobs, reports and analyses."""
