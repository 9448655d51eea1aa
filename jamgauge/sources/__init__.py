"""Data sources and sinks: input tables, topics, CSV folders and output tables."""
