"""Atomic, idempotent writers.

Existing files are never overwritten or deleted. Output is staged in a hidden folder and then
renamed. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""
