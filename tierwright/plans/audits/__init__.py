"""Jobs that audit the source tables and past reviews."""
