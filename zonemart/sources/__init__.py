"""Reading and writing: scans with explicit schemas, JSON page and weather payload ingestion, monthly landing, writers and the keyed upsert table."""
