"""Maintenance of the stored history."""
