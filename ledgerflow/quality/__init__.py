"""Read-only data quality checks for each layer, from the raw source to the mart."""
