"""Storage for results: scratch tables, published tables and incrementally written tables."""
