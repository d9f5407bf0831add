"""Read-only reports, implemented as DataFrame transformations.

A parameter named `fact` accepts the stored sales fact table or any DataFrame with the fact columns
that the report requires, such as `etl.fact.priced_lines`.
"""
