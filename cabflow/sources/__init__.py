"""Readers for trip files, landed tables, message topics and file listings."""
