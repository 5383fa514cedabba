"""Structured Streaming jobs.

Each job stores its checkpoint and tables in its own folder. When restarted with the same folder,
it resumes without data loss or double counting.
"""
