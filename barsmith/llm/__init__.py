"""Prepare text for language-model training: filter, deduplicate, mix, tokenize, pack and format it.

Documents are DataFrames with ``doc_id`` and ``text``. Nothing else in barsmith depends on this package.
"""
