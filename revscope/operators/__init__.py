"""DataFrame-in, DataFrame-out operators of the review jobs."""
