"""Metric and report definitions. Each report is a function ``(spark, source) -> DataFrame``."""
