"""Station occupancy over time and bike flows between polls."""
