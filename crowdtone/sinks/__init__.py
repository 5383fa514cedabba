"""Sinks for overwritten outputs, append-only logs and tables updated in place."""
