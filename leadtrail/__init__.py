"""Marketing attribution and product adoption analytics for a retail bank, on Apache Spark."""

__version__ = "0.2.0"
