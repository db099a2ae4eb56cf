"""Tillhouse: a PySpark retail data warehouse, from a shop's paginated API to a star schema."""

__version__ = "0.1.0"
