"""End-to-end pipelines that turn a store's raw files into published graphs and tables."""
