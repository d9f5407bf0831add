"""Data sources and sinks: Parquet folders, CSV deliveries, the warehouse and scratch storage."""
