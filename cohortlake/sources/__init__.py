"""Readers and writers for files, folders and the catalog."""
