"""Readers and writers for input tables, CSV directories, in-memory records and incremental tables."""
