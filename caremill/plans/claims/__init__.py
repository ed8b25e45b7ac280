"""Claims pipelines: JSON ingestion and export, lookups and summary statistics."""
