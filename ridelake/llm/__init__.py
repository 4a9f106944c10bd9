"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``, ``source``,
``lang``, ...) and the query that applies it with production settings to a whole table folder.
"""
