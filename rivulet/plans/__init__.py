"""Batch jobs. Each job takes a session and a folder of Parquet tables."""
