"""Access-log and plain-text analytics on Apache Spark."""

__version__ = "0.1.0"
