"""Reports on tier history, projections and thresholds."""
