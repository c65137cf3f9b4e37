"""Silver layer: typed, harmonised and deduplicated tables at the grain of their sources."""
