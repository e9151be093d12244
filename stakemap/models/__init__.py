"""Models that impute missing values in the holdings. Training is deterministic."""
