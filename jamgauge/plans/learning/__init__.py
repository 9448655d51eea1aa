"""Models trained on the history and evaluated on held-out data."""
