"""Readers and writers: Parquet tables, replay text, changelog CSV, consoles."""
