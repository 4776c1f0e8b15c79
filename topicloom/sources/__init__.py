"""Readers and writers for tables, file directories and line-oriented text."""
