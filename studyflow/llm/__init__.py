"""Operators for preparing language-model training data: scoring, filtering, deduplication,
redaction, vector search, tokenization and packing.

Nothing else in the library imports this subpackage.
"""
