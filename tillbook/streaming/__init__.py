"""Structured Streaming jobs that process files, order headers and order lines as they arrive."""
