"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job takes a streaming DataFrame and a directory for its tables and checkpoint, and returns a
writer that can be started with any trigger. Restarting with the same directory resumes from the
checkpoint without data loss or duplicates. Late data is always accepted, so there are no watermarks.
"""
