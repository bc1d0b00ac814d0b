"""Pre-publish data quality checks on the catalog, the observations and the published history."""
