"""Starloom: a star-schema warehouse, data marts and analytics implemented as Spark jobs."""

__version__ = "0.2.0"
