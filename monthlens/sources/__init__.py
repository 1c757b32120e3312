"""Readers for the raw tables, feed validation, response parsing and writers."""
