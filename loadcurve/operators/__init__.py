"""DataFrame-in, DataFrame-out operators of the load-curve analytics."""
