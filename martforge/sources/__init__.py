"""Readers and writers of the warehouse's tables and raw files."""
