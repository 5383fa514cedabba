"""Substring deduplication, near-duplicate detection and text similarity."""
