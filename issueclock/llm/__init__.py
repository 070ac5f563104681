"""Operators that turn a corpus of documents into training data for a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column; mixing and sharding
also read ``source``. Other columns, regardless of name, are ignored or passed through unchanged by
operators that return full rows. An empty corpus produces an empty result with the same schema as
a non-empty one would.

The prefix trie operates on conversation turns instead, and nearest-neighbor search on embeddings.
``jobs`` applies each operator to its input table in a data directory.
"""
