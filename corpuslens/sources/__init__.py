"""Readers for the corpus tables and plain text files."""
