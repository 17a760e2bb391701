"""Readers for landed tables, stored pages and stored listing files."""
