"""Jobs that ingest fetched documents into the raw tables and maintain those tables."""
