"""Text corpus preprocessing for training: scoring, deduplication, decontamination, formatting and packing.

Operators take *documents*: any DataFrame with an integer `doc_id` and a string `text`. They share these conventions:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Other columns are never read, so their names cannot collide. Operators that filter or edit documents preserve them.
- Each input row is a separate document, even if its `doc_id` is null or duplicated.
- Empty input produces empty output.
- The input may be scanned multiple times, so it should be materialized or otherwise deterministic.
- A *word* is a run of characters other than ASCII whitespace, unless an operator documents otherwise.

Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
Per-key counts are pre-aggregated before the shuffle and materialized before being joined back. The resulting plain
joins rely on adaptive query execution (AQE) to split skewed keys, so keep ``spark.sql.adaptive.enabled`` on.
"""
