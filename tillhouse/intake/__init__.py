"""Batch ingestion of new lines and orders, enforcing the warehouse's integrity constraints."""
