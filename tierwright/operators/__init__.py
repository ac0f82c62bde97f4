"""DataFrame transformations for the KPI rules, the order mapping and their shared building blocks."""
