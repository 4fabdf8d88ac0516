"""Readers: the loaded tables, raw register documents and downloaded files."""
