"""Analytics for equity holdings and their headquarters, on Apache Spark."""

__version__ = "0.1.0"
