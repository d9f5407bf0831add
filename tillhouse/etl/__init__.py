"""Batch ETL jobs that build and correct the warehouse tables."""
