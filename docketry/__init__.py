"""Build a case table and summary statistics from collected court decisions with Apache Spark."""

__version__ = "0.1.0"
