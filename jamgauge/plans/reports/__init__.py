"""Rollups, rankings and distributions."""
