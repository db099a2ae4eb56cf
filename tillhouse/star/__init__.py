"""Maintenance of the raw tables, the three dimensions and the facts."""
