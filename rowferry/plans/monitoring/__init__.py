"""Feed health monitoring: completeness, lag, latency and volume."""
