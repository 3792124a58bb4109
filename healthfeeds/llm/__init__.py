"""Operators that prepare a text corpus for training a language model.

Each takes a table of documents with an integer ``doc_id`` and a ``text``, and follows these rules:

- Null text is treated as empty. Text is never truncated, and each document must fit in one task.
- Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
