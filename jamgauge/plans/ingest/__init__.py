"""Parsing of the three feeds, and the ingestion jobs that move readings between them."""
