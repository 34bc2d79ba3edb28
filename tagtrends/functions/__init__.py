"""Column builders: cleaners, keyword matching and map classes."""
