"""General-purpose DataFrame operators: statistics, cleaning, encoding, splitting and metrics."""
