"""Business reports over the star schema and the dated snapshots."""
