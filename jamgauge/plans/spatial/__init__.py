"""Maps, neighbours and the road graph."""
