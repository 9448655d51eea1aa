"""Reusable DataFrame operators for decoding, snapshots, time series, and spatial and graph data."""
