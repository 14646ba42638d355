"""Spark jobs that measure AI coding agent activity in a code-hosting site's public events."""

__version__ = "0.1.0"
