"""Maintenance jobs that keep the data lake up to date without a full rebuild."""
