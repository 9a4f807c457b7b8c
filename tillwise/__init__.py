"""Customer lifecycle and campaign analytics for retail transaction data, built on PySpark."""
