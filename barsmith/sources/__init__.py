"""Schema definitions, input readers and Parquet output tables."""
