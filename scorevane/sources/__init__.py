"""Readers and writers for input tables, file formats, persisted tables and raw documents."""
