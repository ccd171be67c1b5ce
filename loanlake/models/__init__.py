"""Models built from loan statements, trained and applied on Spark."""
