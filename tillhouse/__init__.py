"""A restaurant sales warehouse on Spark: loading, order intake, marts, models and streams."""

__version__ = "0.2.0"
