"""Executor-side inference with user-supplied models: NER, sentiment and report narratives."""
