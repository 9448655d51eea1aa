"""Streaming jobs, run over the captured messages."""
