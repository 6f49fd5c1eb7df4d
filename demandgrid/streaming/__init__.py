"""Incremental counting from a trip stream, and keeping the panel current."""
