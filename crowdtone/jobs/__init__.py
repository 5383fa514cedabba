"""Batch jobs that take DataFrames, write results to a folder, and return the written rows."""
