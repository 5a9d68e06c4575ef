"""Writers for text, N-Triples, Turtle and tables backed by a commit log."""
