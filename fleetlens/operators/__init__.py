"""DataFrame operators: log ingestion, rollups, regression, words, transforms."""
