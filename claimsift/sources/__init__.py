"""Readers and writers for claims, results and intermediate tables."""
