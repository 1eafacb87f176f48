"""Training-data operations: deduplication, filtering, mixing, formatting, tokenising.

Each module holds one operation with its own interface on DataFrames; the
module ``queries`` applies them to the tables ``documents``, ``embeddings``
and ``conversations`` of a folder.
"""
