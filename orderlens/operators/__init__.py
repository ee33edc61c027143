"""DataFrame-to-DataFrame transformations; every one is lazy."""
