"""DataFrame-to-DataFrame operators: preparation, ranges, metrics, ranking."""
