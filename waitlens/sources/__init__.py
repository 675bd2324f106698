"""Readers and writers for the file formats and tables shared between jobs."""
