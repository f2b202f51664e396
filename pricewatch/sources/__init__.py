"""Readers, writers and stored-data layouts."""
