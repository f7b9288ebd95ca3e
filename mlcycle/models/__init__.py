"""Models: a persistable rule model, the boosted-tree pipeline, scoring and search."""
