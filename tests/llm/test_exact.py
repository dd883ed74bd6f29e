"""Tests for exact deduplication and the fuse filters and snapshots it uses."""

import hashlib
import re

import numpy as np
import pytest

from hinterland.llm.exact import (
    Snapshot,
    split_into_batches,
    find_exact_duplicates,
    find_batch_duplicates,
)
from hinterland.llm.fuse_filter import FuseFilter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    normalize_rows,
    generate_text,
)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 1_000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    members, non_members = np.split(
        np.random.default_rng(count).bit_generator.random_raw(count + 50_000), [count]
    )
    fuse_filter = FuseFilter.of(np.concatenate([members, members[:3]]))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 0.006
    assert len(fuse_filter.table) < 1.5 * count + 100


def test_duplicate_groups_match_brute_force_across_batches_with_hot_key(
    spark, large_scale
):
    rows = [
        (n, generate_text(n % 20, 8).replace(" ", " \n\t"[: 1 + n % 3]))
        for n in range(60)
    ]
    rows += [(n, "one hot text") for n in range(100, 220)] + [
        (300, "One hot text"),
        *EDGE_CASE_ROWS,
    ]
    groups = {}
    for doc_id, text in normalize_rows(rows):
        groups.setdefault(re.sub("[ \t-\r]", "", text), []).append((-len(text), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for text, group in groups.items()
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
        for _, doc_id in group
    ]

    result = find_exact_duplicates(split_into_batches(make_corpus_df(spark, rows), 3))

    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_stored_snapshot_verifies_digest_matches_against_text(spark, tmp_path):
    find_batch_duplicates(
        make_corpus_df(spark, [(1, "kept text"), (2, "other text")])
    ).snapshot().write(str(tmp_path))
    # Simulate a hash collision: the text of document 2 no longer matches its stored digest.
    snapshot = Snapshot.read(
        spark, str(tmp_path), make_corpus_df(spark, [(1, "kept text"), (2, "changed")])
    )

    batch = find_batch_duplicates(
        make_corpus_df(spark, [(7, "kepttext"), (8, "other text"), (9, "new")]),
        [snapshot],
    )

    assert {row.doc_id: row.text_id for row in batch.members.frame.collect()} == {
        7: 1,
        8: 8,
        9: 9,
    }
    assert {row.text_id for row in batch.new_texts.frame.collect()} == {8, 9}
