"""Operators that turn a corpus of raw documents into training data for language models.

Every operator reads ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and texts are always processed in full.
- Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null ids sort last.
- Other columns never affect the result. An operator that returns the input rows writes all its results to the single
  ``output`` column and leaves the other columns unchanged.
- Empty input produces an empty result with the usual schema.
"""
