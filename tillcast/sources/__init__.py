"""Readers and writers for sales tables, CSV exports, fragment files and model weights."""
