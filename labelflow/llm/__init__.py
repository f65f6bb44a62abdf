"""Prepare training data from a raw text corpus: filtering, deduplication, tokenisation and sharding.

Operators read the columns ``doc_id`` and ``text``. Nothing else in labelflow depends on this package.
"""
