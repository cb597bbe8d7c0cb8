"""The fraud model: features, training, scoring and monitoring."""
