"""Readers, schemas and table writers for the two event logs and the stored tables."""
