"""Corpus preparation for language model training: filtering, deduplication, mixing, sharding and encoding.

The operators take DataFrames with an integer `doc_id` column and a `text` column, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated on read.
- A document is identified by the composite key (`doc_id`, `text`), so ids may be null or duplicated.
  Null ids sort last, and ties on id are broken by a hash of the text.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""
