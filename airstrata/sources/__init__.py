"""Readers for delivered files and stored tables."""
