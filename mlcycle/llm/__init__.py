"""Operators that prepare text, vectors and web archives for model training.

Each module holds one operator with its own columns and parameters, and the
query that applies it to the ``documents``, ``embeddings`` or ``pages`` table.
Nothing outside this subpackage imports it.
"""
