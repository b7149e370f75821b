"""Operators that turn a corpus of documents into training data for language models.

Every operator reads the ``doc_id`` (integer) and ``text`` columns and ignores all others,
regardless of name. Null text is treated as empty, text is never truncated, and empty input
produces empty output. Each operator documents how it handles null and duplicate ids.

Nothing outside this subpackage depends on it.
"""
