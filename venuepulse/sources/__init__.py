"""Readers, parsers and writers of tables, text lines and message feeds."""
