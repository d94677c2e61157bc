"""Readers for the raw inputs: parquet tables, gzip dumps and topics."""
