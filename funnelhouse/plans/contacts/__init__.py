"""Reports on contact labels, sources and duplicates."""
