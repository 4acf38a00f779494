"""Text corpus preparation for language model training.

Page and embedding operators document their own contracts. Document operators read the `doc_id` and
`text` columns; mixing also reads `source`, and quality also reads `lang`. They share these rules:

- Null text is treated as empty, and text is never truncated.
- Every input row is a document. Ids are passed through and may be null or duplicated. When documents
  are ranked by id, nulls rank last.
- Rows with the same id and text get the same results, except for their sampling ranks.
- Other columns are only read when a parameter names them, so their names can't collide.
- Empty input produces an empty result with the usual schema.
"""
