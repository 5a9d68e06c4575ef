"""Build, enrich and analyse RDF graphs of publications and chemical compounds on Spark."""

__version__ = "0.1.0"
