"""Operators that turn raw documents into training data for language models.

Every operator processes texts of any length without truncation and returns an empty DataFrame for
empty input. Its docstring describes how it handles nulls, ties, duplicate rows and extra columns.

Nothing else in the library depends on this package.
"""
