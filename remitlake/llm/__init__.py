"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they work across
rows. They process every row without sampling or truncation, and handle edge cases consistently:

- Null text is treated as empty. A null ``doc_id`` is kept, but has the lowest priority in tie-breaks.
- Duplicate rows are processed like any other row, and each gets its own result.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Added columns overwrite existing columns of the same name.

:mod:`remitlake.llm.queries` applies each operator to the tables of a lake.
"""
