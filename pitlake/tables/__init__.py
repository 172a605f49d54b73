"""Storage layer: versioned tables, catalog tables and quarantine tables, all stored as Parquet."""
