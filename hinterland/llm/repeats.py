"""Deduplicate repeated text across the corpus, keeping the first occurrence.

Whole paragraphs are matched with MinHash LSH, which tolerates small edits; see ``paragraphs``.
Exact repeats are also detected regardless of paragraph boundaries; see ``passages``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import select_documents
from hinterland.llm.minhash import LshBanding
from hinterland.llm.paragraphs import find_repeated_paragraphs
from hinterland.llm.passages import find_repeated_passages
from hinterland.llm.spans import merge_overlaps, replace_spans
from hinterland.runtime import materialize


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, banding: LshBanding = LshBanding()
) -> DataFrame:
    """Return the spans to remove as ``doc_id``, ``start``, ``end`` and the original ``source_id``.

    Among similar lines or paragraphs, the first by id and position is kept. The rest are reported
    if they have at least ``min_words`` words, alone or combined with adjacent repeats. Passages of
    that length that appear verbatim in an earlier document are also reported, from first word to
    last. Shorter spans are never reported. Matching ignores case and whitespace differences, and
    compares words by 64-bit hash. Overlapping spans are merged and take the minimum ``source_id``.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts_df = select_documents(docs)
    paragraphs_df = materialize(
        find_repeated_paragraphs(texts_df, min_words, banding)
    ).frame
    passages_df = find_repeated_passages(texts_df, min_words)
    return merge_overlaps(
        paragraphs_df.union(passages_df), ["doc_id"], source_id=F.min("source_id")
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, banding: LshBanding = LshBanding()
) -> DataFrame:
    """Return each ``doc_id`` and its ``text`` with the spans from ``find_repeated_spans`` removed.

    ``removed`` lists the spans; ``n_removed`` and ``removed_chars`` are their count and total
    length. Null texts become empty strings. Duplicate rows are preserved and do not count as
    repeats of each other; rows with a null id and extra columns are dropped.
    """
    spans_df = find_repeated_spans(docs, min_words, banding)
    removals_df = spans_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
            "removed"
        ),
        F.expr("sum(end - start) AS removed_chars"),
    )
    return (
        select_documents(docs)
        .join(materialize(removals_df).join_side, "doc_id", "left")
        .select(
            "doc_id",
            F.expr("bigint(coalesce(array_size(removed), 0)) AS n_removed"),
            F.expr("coalesce(removed_chars, 0) AS removed_chars"),
            F.expr("coalesce(removed, array()) AS removed"),
            replace_spans(F.col("text"), F.col("removed"), lambda _: F.lit("")).alias(
                "text"
            ),
        )
    )
