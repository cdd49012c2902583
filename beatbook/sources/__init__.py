"""Readers and writers for input tables, release folders, zip archives, CSV text and the warehouse."""
