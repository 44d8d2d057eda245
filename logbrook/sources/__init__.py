"""Readers and writers for files, catalog tables, databases, brokers and cells."""
