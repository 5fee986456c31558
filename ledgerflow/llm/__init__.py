"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

All operators follow these conventions unless documented otherwise:

* Documents are rows with ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
* A word is a sequence of characters other than ASCII whitespace.
* Operators preserve all input rows, including duplicates, and their columns. Results are added as
  columns and overwrite input columns of the same name; no other column names are reserved.
* Empty input produces an empty result with the usual schema.
* Texts are never truncated, regardless of length.
"""
