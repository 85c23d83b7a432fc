"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, packing and sharding.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows with a null `doc_id` are processed normally and sort last when ordering by ID.
- Rows with the same ID but different text are distinct documents. Duplicate rows all get the same result.
- Other columns are never read, regardless of name. Filters pass them through; reports drop them.
- Empty input produces an empty result with the usual schema.
"""
