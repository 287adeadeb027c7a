"""Data ingestion and export: single sources, multi-file deliveries, chunk exports and chunk responses."""
