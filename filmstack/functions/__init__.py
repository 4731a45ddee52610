"""Column functions: identifiers, text analysis and ranking helpers."""
