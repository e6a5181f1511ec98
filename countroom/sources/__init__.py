"""Readers and writers for data outside the store: tables, ZIP archives and XML files."""
