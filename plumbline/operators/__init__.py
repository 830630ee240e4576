"""DataFrame-to-DataFrame transformations. They persist only intermediate results."""
