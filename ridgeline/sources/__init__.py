"""Readers and writers for the project's line-oriented text formats."""
