"""Query plan patterns that keep partitions balanced under key skew."""
