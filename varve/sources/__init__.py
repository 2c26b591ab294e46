"""Readers and writers for files, stages, tables, web services and databases."""
