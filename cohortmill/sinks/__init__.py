"""Writers for partitioned datasets, catalog tables and versioned tables."""
