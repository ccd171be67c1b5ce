"""Load, clean, merge, analyse and publish monthly loan statements with Apache Spark."""

__version__ = "0.1.0"
