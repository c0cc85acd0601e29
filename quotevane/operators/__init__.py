"""DataFrame-to-DataFrame transformation functions."""
