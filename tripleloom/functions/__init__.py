"""Column expressions for RDF terms, identifiers, paths, times and service responses."""
