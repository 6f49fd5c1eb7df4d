"""DataFrame-to-DataFrame steps: panel build, ids, splits, profiles, weather joins, encoding, scores."""
