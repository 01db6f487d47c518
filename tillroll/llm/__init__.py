"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation, packing and archiving.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Output columns overwrite input columns of the same name. No other column names are reserved.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
