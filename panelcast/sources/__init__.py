"""Raw sources, loaders and stored tables."""
