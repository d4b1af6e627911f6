"""Operators that turn a text corpus into training data for language models.

Input documents need an integer ``doc_id`` column and a ``text`` column. Nothing else in riskloom
depends on this subpackage.
"""
