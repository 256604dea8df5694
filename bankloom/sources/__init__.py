"""Readers for input tables, delivered text files and saved JSON responses."""
