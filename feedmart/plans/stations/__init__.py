"""The station list and its history."""
