"""DataFrame-in, DataFrame-out operators of the incident model."""
