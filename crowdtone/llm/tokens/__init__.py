"""Counting, encoding and decoding tokens with a SentencePiece vocabulary."""
