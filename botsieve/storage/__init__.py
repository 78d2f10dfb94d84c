"""Shared storage: checkpoints, commit logs and tables that support merges."""
