"""DataFrame operators: cleaning, statistics, ordering, neighbours, metrics and alerts."""
