"""Training-data operators: tokenising, filtering, de-duplication, archives and sharding."""
