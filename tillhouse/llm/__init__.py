"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Operators take and return DataFrames. Reporting operators read only their documented columns.
Operators that filter or transform documents preserve all other columns, regardless of name.
"""
