"""DataFrame-to-DataFrame transformations used to build jobs."""
