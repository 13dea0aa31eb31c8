"""DataFrame -> DataFrame steps: filters, mentions, windows, ranking and counters."""
