"""Preparing a text corpus for language-model training: cleaning, deduplication, scoring and packing.

The document operators read only the ``doc_id`` and ``text`` columns, so other columns may have any name.
Null text is treated as empty. Two other operators work on a table of embeddings: nearest-neighbour search
and hard-negative mining. Nothing else in the library depends on this package.
"""
