"""DataFrame transformations for audits, reports and planning."""
