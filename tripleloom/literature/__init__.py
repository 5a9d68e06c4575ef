"""Literature analytics for compounds and their chemical classes."""
