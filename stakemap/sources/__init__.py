"""Data sources and sinks: Parquet, CSV, GeoJSON, scratch storage and remote services."""
