"""Readers: the parquet tables a deployment keeps, and decoders for raw files."""
