"""Post sources: tables, CSV archives, topics, and tables replayed as streams."""
