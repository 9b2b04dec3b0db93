"""Jobs that ingest captured responses into bronze and track each source's watermarks."""
