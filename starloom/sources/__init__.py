"""Readers for source systems and downloaded files, and table storage."""
