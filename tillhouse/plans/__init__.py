"""Named queries: end-to-end jobs that take a session and a source, and return a DataFrame.

The source is either a read-only directory of Parquet tables or a `Warehouse`. A query that writes
tables also takes a target `warehouse`, and first copies any missing tables into it. The target
defaults to the source if that is a warehouse, and otherwise to a scratch warehouse.
"""
