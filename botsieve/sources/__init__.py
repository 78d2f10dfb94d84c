"""Readers and writers for the input tables and CSV formats, with explicit schemas."""
