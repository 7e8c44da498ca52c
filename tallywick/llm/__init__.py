"""Text corpus preprocessing for language model training: filtering, deduplication, masking and tokenization.

Operators take documents with an integer ``doc_id`` column and a ``text`` column. The ``jobs`` module runs
each operator on a directory of tables. Nothing outside this package depends on it.
"""
