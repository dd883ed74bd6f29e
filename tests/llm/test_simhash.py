"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from hinterland.llm.simhash import group_fingerprints, find_near_duplicates
from hinterland.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_corpus_df,
    replace_words,
    normalize_rows,
    compute_component_ids,
    generate_text,
)


def reference_simhash(text: str) -> int:
    words = split_ascii_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        p
        for p in combinations(fingerprints, 2)
        if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= max_distance
    )
    return {doc_id: doc_id for doc_id in fingerprints} | compute_component_ids(edges)


def test_fingerprints_and_components_match_brute_force(spark):
    rows = [(n, replace_words(generate_text(n % 4, 300), n)) for n in range(40)]
    rows += [
        (40, "One  TWO\nthree"),
        (41, "one two three"),
        (42, "a b c d e"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in normalize_rows(rows)
    }
    components = reference_components(fingerprints, 4)

    result = find_near_duplicates(make_corpus_df(spark, rows)).collect()

    expected = [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id, _ in normalize_rows(rows)
    ]
    assert sorted((d, f % 2**64, c) for d, f, c in result) == sorted(expected)
    assert (
        components[41] == 40
        and components[9003] == 9001
        and len(set(components.values())) < 40
    )


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_dense_clusters_and_chains_are_grouped_by_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), []
    for _ in range(12):
        cluster = [rng.getrandbits(64)]
        for _ in range(40):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints += cluster
    signed_rows = [
        (n, (value + 2**63) % 2**64 - 2**63) for n, value in enumerate(fingerprints)
    ]

    result_df = group_fingerprints(
        create_small_dataframe(spark, signed_rows, "doc_id long, fingerprint long"),
        distance,
    )

    actual = {row.doc_id: row.component_id for row in result_df.collect()}
    assert actual == reference_components(dict(enumerate(fingerprints)), distance)


def test_rejects_too_large_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(make_corpus_df(spark, []), max_distance=12)
