"""General-purpose DataFrame operators that preserve parallelism under key skew."""
