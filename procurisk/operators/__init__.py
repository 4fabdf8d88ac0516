"""DataFrame operators: features, detectors, risk tables, checks and loads."""
