"""Preparation of text corpora for language-model training.

Each operator takes a DataFrame of documents with a string ``text`` and an integer ``doc_id``. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as empty, and texts are never truncated.
- Each row is a separate document, even if it duplicates another row or its ``doc_id`` is null or non-unique.
- Other columns pass through. An output column overwrites an input column of the same name, and
  input columns never collide with intermediate columns.
- Empty input produces an empty result with the usual schema.
"""
