"""DataFrame -> DataFrame operators: merges, tagging, assets, features, splits, statistics."""
