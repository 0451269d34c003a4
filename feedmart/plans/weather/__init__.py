"""Weather time series and their relationship to bike usage."""
