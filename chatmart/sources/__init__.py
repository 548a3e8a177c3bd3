"""Readers and writers: input tables, export text, CSV landing files, the catalog."""
