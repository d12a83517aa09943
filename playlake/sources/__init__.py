"""Readers for staged input, and readers and writers for lake tables."""
