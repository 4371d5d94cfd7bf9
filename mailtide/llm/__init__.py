"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Other columns are never read, so their names and null values have no effect.
- Empty input produces an empty result with the usual output schema.
"""
