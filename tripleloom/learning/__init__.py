"""Models trained on the enriched graph."""
