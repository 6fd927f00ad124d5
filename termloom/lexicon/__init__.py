"""Datasets derived from the flattened terms: display names, glossaries, search and statistics."""
