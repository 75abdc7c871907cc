"""Operators that prepare text corpora for training language models.

They read a table of documents with the columns `doc_id` (bigint) and `text`, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A *word* is a run of characters other than ASCII whitespace. Positions are zero-based code point offsets.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. When passed through, any that share a result column's name are overwritten.

Nothing else in the library depends on this package.
"""
