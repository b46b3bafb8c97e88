"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables ``documents``, ``labels`` and ``pages`` of a catalog folder.
"""
