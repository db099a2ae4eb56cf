"""Readers for the shop's paginated API, its request log and Parquet datasets."""
