"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| ``exact`` | Exact deduplication against immutable snapshots with binary fuse filters |
| ``simhash`` | Near-duplicate detection using meet-in-the-middle SimHash search |
| ``repeats`` | Repeated paragraph and passage detection using MinHash banding |
| ``decontamination`` | Benchmark contamination detection using greedy string tiling |
| ``quality`` | Quality scoring using a sparse rule ensemble |
| ``toxicity`` | Toxicity scoring using character n-grams with naive Bayes scaling |
| ``language`` | Language identification using prediction by partial matching (PPM) |
| ``class_model`` | Perplexity scoring using a class-based bigram model |
| ``personal_data`` | PII redaction using boosted trees over candidate spans |
| ``packing`` | Training sequence packing using best-two-fit bin packing |

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles
edge cases the same way:

- Null text is treated as empty. Rows with a null ``doc_id`` are dropped.
- Rows that share a ``doc_id`` are assumed to be duplicates. Each gets its own result.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Texts are loaded in full, so task memory is proportional to the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
