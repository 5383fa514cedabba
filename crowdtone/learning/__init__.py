"""Lightweight models trained on labelled posts to approximate or correct expensive models."""
