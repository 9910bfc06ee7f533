"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they document and ignore all others, regardless of name. Operators that filter or rewrite
a corpus pass extra columns through unchanged. An empty corpus produces an empty result.
"""
