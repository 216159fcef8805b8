"""Readers and writers: landed tables, CSV files, JSON responses and lake tables."""
