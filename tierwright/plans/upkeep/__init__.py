"""Maintenance jobs that publish new versions of the source tables."""
