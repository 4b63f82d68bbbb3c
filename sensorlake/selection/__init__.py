"""Feature selection: identify sensors that are relevant to failures and those that are redundant."""
