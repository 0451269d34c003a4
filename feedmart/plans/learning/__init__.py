"""Models trained on the station status history."""
