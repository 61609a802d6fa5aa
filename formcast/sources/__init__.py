"""Readers for the raw tables and the text formats they carry."""
