"""Preparing text for language-model training: filtering, deduplication, scoring, search and tokenization.

The operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
