"""Preparation of training text: cleaning, deduplication, mixing, sharding and token files.

Every operator takes a ``documents`` table with at least ``doc_id`` and ``text``
(most also use ``source`` or ``lang``) and returns a DataFrame.
"""
