"""Unsupervised anomaly detectors. Each takes `Points` and returns one row per `id` with a 0/1 `flag`."""

# Target fraction of points that a detector flags as anomalies.
CONTAMINATION = 0.02
