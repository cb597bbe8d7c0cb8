"""Service levels: latency, freshness and availability."""
