"""Queries, validation and transformations for triple tables."""
