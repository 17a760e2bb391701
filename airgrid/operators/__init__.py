"""DataFrame operators: schedule, cache, catalogue, labels, requests and enrichment."""
