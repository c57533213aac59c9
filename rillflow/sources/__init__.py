"""Readers and writers: landing tables, files, raw topic records and their sinks."""
