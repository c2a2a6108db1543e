"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated, regardless of length.
- An empty DataFrame produces an empty result with the usual schema.
- Other columns are ignored, regardless of name. Those listed in ``keep`` are passed through, except
  that an output column replaces a passthrough column of the same name.

Nothing else in the library imports this package.
"""
