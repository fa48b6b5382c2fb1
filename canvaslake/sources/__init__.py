"""Reading shards, listings and tables."""
