"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty, and a null ``doc_id`` is treated as a regular ID.
* Text is never truncated.
* Each input row produces its own result, so duplicate rows are preserved.
* Empty input returns an empty result with the usual schema.
* Extra columns are ignored, regardless of name. Filters pass them through unchanged.

Nothing else in the library imports this package.
"""
