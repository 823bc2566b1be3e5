"""Readers for the raw inputs: export rows, tagger lines, catalog pages and file listings."""
