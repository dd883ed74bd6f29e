"""Tests that repeated paragraphs and passages are removed and all other text is preserved."""

import random
import re
from itertools import combinations, pairwise

import pytest

from hinterland.llm.corpus import select_documents
from hinterland.llm.minhash import LshBanding
from hinterland.llm.paragraphs import WORDS_PER_BLOCK, find_repeated_paragraphs
from hinterland.llm.passages import find_repeated_passages
from hinterland.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_doc,
    make_corpus_df,
    replace_words,
    normalize_rows,
    compute_component_ids,
    generate_text,
)
from tests.support import LARGE_SCALE_SETTINGS, settings


def jaccard_similarity(left: str, right: str) -> float:
    a, b = ({*zip(*(text.split()[i:] for i in range(5)))} for text in (left, right))
    return len(a & b) / len(a | b)


def test_lsh_uses_fewest_bands_that_meet_target_recall():
    banding = LshBanding()
    band_miss_prob = 1 - banding.threshold**banding.rows_per_band
    assert (
        1 - band_miss_prob**banding.bands
        >= banding.recall
        > 1 - band_miss_prob ** (banding.bands - 1)
    )


@pytest.mark.parametrize(
    "block_words", [50_000, 400], ids=["whole buckets", "crowded buckets"]
)
def test_paragraph_groups_match_all_pairs_comparison(spark, block_words):
    rng, texts = random.Random(1), []
    for seed in range(3):
        variants = [generate_text(seed, 90)]
        for _ in range(35):
            variants.append(
                replace_words(
                    rng.choice(variants), *rng.sample(range(90), rng.randrange(4))
                )
            )
        texts += variants
    rng.shuffle(texts)
    pairs = combinations(range(len(texts)), 2)
    component_ids = compute_component_ids(
        (a, b) for a, b in pairs if jaccard_similarity(texts[a], texts[b]) >= 0.8
    )
    docs = select_documents(
        make_corpus_df(
            spark, [(n, f"title {n}\n\n{text}\nend") for n, text in enumerate(texts)]
        )
    )

    with settings(spark, {WORDS_PER_BLOCK.key: block_words}):
        removed = find_repeated_paragraphs(docs, 50, LshBanding()).collect()

    assert {r.doc_id: r.source_id for r in removed} == {
        n: root for n, root in component_ids.items() if n != root
    }
    assert 3 < len(set(component_ids.values())) and len(removed) > 50


@pytest.mark.parametrize(
    ("min_words", "plan"),
    [(3, {}), (50, {}), (50, LARGE_SCALE_SETTINGS)],
    ids=["short", "long", "shuffled"],
)
def test_repeated_passages_match_brute_force_sliding_window(spark, min_words, plan):
    rng = random.Random(2)
    source_words = generate_text(0, 400).split() + ["la"] * 90

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randrange(2 * min_words + 5)])

    rows = [
        (
            n,
            rng.choice([" ", "\n", " 😀  "]).join(
                sample_excerpt() for _ in range(n % 5)
            ),
        )
        for n in range(80)
    ]
    rows += [(100, rows[9][1]), rows[14], *EDGE_CASE_ROWS]
    expected, first_doc_by_ngram = set(), {}
    for doc_id, text in sorted(normalize_rows(rows)):
        words = list(re.finditer(r"\S+", text))
        for window in zip(*(words[i:] for i in range(min_words))):
            if (
                first_doc_by_ngram.setdefault(tuple(word[0] for word in window), doc_id)
                < doc_id
            ):
                expected |= {
                    (doc_id, offset)
                    for offset in range(window[0].start(), window[-1].end())
                }

    with settings(spark, plan):
        result = find_repeated_passages(
            select_documents(make_corpus_df(spark, rows)), min_words
        ).collect()

    assert {
        (row.doc_id, offset) for row in result for offset in range(row.start, row.end)
    } == expected
    assert len({doc_id for doc_id, _ in expected}) > 20


def test_removes_repeats_and_preserves_clean_text(spark):
    paragraph = generate_text(1, 60)
    passage = generate_text(2, 50)
    short_text = generate_text(3, 49)
    reformatted = passage.upper().replace("A ", "A\n")
    rows = [
        (
            1,
            f"{paragraph}\n{generate_text(10, 80)} {passage} {generate_text(11, 70)}\n{short_text}",
        ),
        (
            2,
            f"😀 {generate_text(12, 20)}\n{replace_words(paragraph, 30)}\n{generate_text(13, 20)}",
        ),
        (3, f"😀 {generate_text(14, 200)} {passage} {generate_text(15, 200)}"),
        (4, f"{generate_text(16, 5)} {reformatted} {generate_text(17, 5)}"),
        (5, f"{generate_text(18, 100)}\n{short_text}"),
        *EDGE_CASE_ROWS,
    ]

    result = remove_repeats(make_corpus_df(spark, rows)).collect()

    assert_one_row_per_doc(result, rows)
    result_by_id = {row.doc_id: row for row in result}
    texts = dict(normalize_rows(rows))
    assert {doc_id for doc_id, row in result_by_id.items() if row.n_removed} == {
        2,
        3,
        4,
    }
    assert all(row.text == texts[row.doc_id] for row in result if not row.n_removed)
    assert (
        result_by_id[2].text == f"😀 {generate_text(12, 20)}\n\n{generate_text(13, 20)}"
    )
    for doc_id, duplicate in ((3, passage), (4, reformatted)):
        ((start, end, source_id),), text = result_by_id[doc_id].removed, texts[doc_id]
        assert source_id == 1 and text[start:end] == duplicate
        assert result_by_id[doc_id].text == text[:start] + text[end:]
        assert result_by_id[doc_id].removed_chars == end - start


def test_detects_edited_multiline_passages_and_ignores_repeats_below_min_length(spark):
    def insert_line_breaks(text: str, *word_offsets: int) -> str:
        return "\n".join(
            " ".join(text.split()[a:b]) for a, b in pairwise([0, *word_offsets, None])
        )

    passage = generate_text(1, 50)
    full_text = generate_text(2, 96)
    wrapped_text = generate_text(3, 70)
    short_text = generate_text(4, 49)
    duplicates = {
        5: insert_line_breaks(replace_words(passage, 24), 25, 47).replace("\n", "\n\n"),
        6: insert_line_breaks(replace_words(full_text, 25, 46), 25, 73, 75),
        7: insert_line_breaks(replace_words(wrapped_text, 35), *range(10, 70, 10)),
        9: f"{short_text} {generate_text(5, 2)}",
    }
    rows = [
        (1, f"{generate_text(10, 30)}\n{insert_line_breaks(passage, 25, 47)}"),
        (2, insert_line_breaks(full_text, 25, 73, 75)),
        (3, wrapped_text),
        (4, f"{short_text}\n{generate_text(11, 2)}"),
        (5, f"😀 {generate_text(12, 9)}\n{duplicates[5]}\n{generate_text(13, 9)}"),
        (8, f"{generate_text(14, 30)}\n{short_text}\n{generate_text(15, 30)}"),
        *((n, duplicates[n]) for n in (6, 7, 9)),
    ]

    removed = find_repeated_paragraphs(
        select_documents(make_corpus_df(spark, rows)), 50, LshBanding()
    ).collect()

    actual = sorted(
        (r.doc_id, dict(rows)[r.doc_id][r.start : r.end], r.source_id) for r in removed
    )
    assert actual == [
        (5, duplicates[5], 1),
        (6, duplicates[6], 2),
        (7, duplicates[7], 3),
        (9, duplicates[9], 4),
    ]
