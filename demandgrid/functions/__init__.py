"""Column expressions: grid cells, hour buckets, calendar parts and feature templates."""
