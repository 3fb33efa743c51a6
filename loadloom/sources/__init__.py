"""Readers and writers for input tables, stored results, scratch space and the CSV exchange formats."""
