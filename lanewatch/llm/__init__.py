"""Text corpus preparation for language-model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Row-wise operators return one result per input row, regardless of its id.
- Cross-document operators first apply :func:`lanewatch.llm.corpus.deduplicate_by_key`.
- Extra columns, regardless of name, are ignored, or passed through unchanged if the operator returns documents.
- Empty input produces an empty result with the usual schema.

Nothing else in lanewatch depends on this subpackage.
"""
