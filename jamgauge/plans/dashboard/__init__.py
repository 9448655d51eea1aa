"""The network snapshot and the dashboard views built on it."""
