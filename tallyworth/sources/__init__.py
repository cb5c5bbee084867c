"""Schemas, readers and table storage."""
