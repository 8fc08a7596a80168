"""Structured Streaming jobs that incrementally update the layers and reports."""
