"""Readers and writers: raw landing tables, layer tables, CSV and JSON."""
