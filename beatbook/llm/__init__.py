"""Prepare text for training language models: filtering, deduplication, scoring, mixing and packing.

Document operators take a DataFrame with `doc_id` and `text`. Unless their docstring says otherwise:

- null text is treated as empty, invalid UTF-8 bytes as U+FFFD, and text is never truncated;
- every input row is a separate document, even if its `doc_id` is null or the whole row is a duplicate;
- other columns are never read, whatever their names, and the filters pass them through unchanged;
- an empty input produces an empty result with the usual schema.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its own tasks.
"""
