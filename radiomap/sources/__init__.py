"""Readers and writers: Parquet tables, CSV export lines, message logs, GeoJSON."""
