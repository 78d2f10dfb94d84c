"""Spark jobs that classify accounts as bot or human from their profiles and posts."""

__version__ = "0.1.0"
