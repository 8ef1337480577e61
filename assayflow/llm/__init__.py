"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Other columns may have any
name: reports ignore them, and filters pass them through unchanged. Null text is treated as an empty string, and
an empty input produces an empty result. Nothing else in the library depends on this package.
"""
