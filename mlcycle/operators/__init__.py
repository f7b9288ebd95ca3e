"""DataFrame operators: features, as-of joins, drift, ranking metrics, routing."""
