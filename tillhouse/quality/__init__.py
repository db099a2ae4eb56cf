"""Data quality checks for bad records, constraint violations and mismatches between layers."""
