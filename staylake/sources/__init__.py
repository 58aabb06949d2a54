"""Readers and writers: raw Parquet tables, CSV landing and the versioned table store."""
