"""Spark jobs for maintaining a storage inventory, its user accounts and related reports."""

__version__ = "0.1.0"
