"""Readers for the input tables, zipped JSON archives and folders of captured responses."""
