"""Product-adoption metrics for a marketplace-seller subscription service, built on PySpark."""

__version__ = "0.1.0"
