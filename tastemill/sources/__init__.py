"""Readers and writers for log directories, tables, collections and the shared scratch directory."""
