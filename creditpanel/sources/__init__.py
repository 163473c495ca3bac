"""Readers and writers: parquet tables, typed CSV, and landing of raw inputs."""
