"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Reporting operators read only the columns they
reference, and operators that filter or rewrite documents pass all other columns through unchanged, so extra
columns never collide with temporary columns. Nothing else in the library depends on this subpackage.
"""
