"""Data quality jobs that audit the raw files and account for the rows each layer drops."""
