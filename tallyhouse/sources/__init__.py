"""Readers and writers for source directories, delimited files and tables."""
