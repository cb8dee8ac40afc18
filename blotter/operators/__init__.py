"""DataFrame operators: projection, counts, deduplication, merges and checks."""
