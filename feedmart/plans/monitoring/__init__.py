"""Reports on polling reliability and feed data quality."""
