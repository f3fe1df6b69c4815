"""DataFrame transformations for features, events, reports and data quality checks."""
