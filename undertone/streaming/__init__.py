"""Structured Streaming jobs over feeds of document changes and search requests.

Each job takes a streaming DataFrame and a ``path`` for its tables and its checkpoint, and returns the
running query. When restarted with the same path, it resumes without data loss or duplicates.
"""
