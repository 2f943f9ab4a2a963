"""General-purpose DataFrame operators designed to tolerate heavily skewed keys."""
