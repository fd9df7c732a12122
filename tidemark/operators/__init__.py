"""DataFrame operators: ordered series, gap filling, statistics, merges and model fitting."""
