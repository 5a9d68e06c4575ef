"""Catalog of the store's releases, manifests and build runs."""
