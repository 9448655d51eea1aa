"""Per-location time series."""
