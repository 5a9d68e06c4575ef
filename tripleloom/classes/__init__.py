"""Chemical classes: memberships, the published class graphs and the ontology."""
