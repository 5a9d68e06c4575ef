"""Readers for tables, text files, N-Triples and Turtle."""
