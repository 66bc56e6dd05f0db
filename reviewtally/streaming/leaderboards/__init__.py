"""Per-batch, non-cumulative counts and rankings of the feed."""
