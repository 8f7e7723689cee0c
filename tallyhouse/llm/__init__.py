"""Text preprocessing for LLM training: filtering, deduplication, scrubbing and tokenization.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` where documents need
to be identified. Unless documented otherwise, they follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Each input row yields one output row, so duplicates are preserved and empty input stays empty.
* Other columns pass through, including nulls. Output columns overwrite columns of the same name.
"""
