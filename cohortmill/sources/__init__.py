"""Readers for Parquet extracts, relational databases, CSV files and lake SQL."""
