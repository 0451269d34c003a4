"""Geospatial station analysis: neighbours, walkable networks and rebalancing."""
