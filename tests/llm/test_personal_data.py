"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re
from itertools import product

import pytest

from hinterland.llm.corpus import select_documents
from hinterland.llm.personal_candidates import PREFILTERS, find_candidate_spans
from hinterland.llm.personal_data import redact_pii, fit_span_model
from hinterland.llm.personal_examples import (
    AMBIGUOUS_TEMPLATES,
    UNAMBIGUOUS_TEMPLATES,
    PLACEHOLDER_ALPHABETS,
    generate_annotated_sentences,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_doc,
    make_corpus_df,
    normalize_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(c) for c in value if c.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *(
        "a.b@c.org",
        "x@y",
        "10.0.0.1",
        "0255.1.2.003",
        "1.2.3.256",
        "4111 1111 1111 1111",
    ),
    *(
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "+49 30",
        "7",
        *".@+-_% \n",
        "é😀",
        " word ",
    ),
]


def reference_pii_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_annotated_sentences(spark))


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(400)]
    rows += [rows[0], *EDGE_CASE_ROWS]

    result = redact_pii(make_corpus_df(spark, rows), model).collect()

    assert_one_row_per_doc(result, rows)
    texts = dict(normalize_rows(rows))
    for row in result:
        base_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.is_base
        ]
        assert base_spans == reference_pii_spans(texts[row.doc_id])
        assert row.spans or row.redacted == texts[row.doc_id]
    assert {span.kind for row in result for span in row.spans} >= set(
        REFERENCE_PII_RULES
    )


def test_non_base_candidates_are_classified_by_format_and_context(spark, model):
    cases = {
        "😀 Ring (212) 555-0187 tonight or mail jo@example.org.": "😀 Ring [PHONE] tonight or mail [EMAIL].",
        "My phone is 2125550187, thanks": "My phone is [PHONE], thanks",
        "Your order 2125550187 has shipped": None,
        "SSN: 900-12-3456.": "SSN: [NATIONAL_ID].",
        "She was born on 14.03.1979 in town": "She was born on [BIRTH_DATE] in town",
        "The bridge opened on 14.03.1979 in town": None,
        "ask jane [at] example [dot] org about it": "ask [EMAIL] about it",
        "use password=hunter2abc to enter": "use password=[SECRET] to enter",
        "see commit 3f2a9c0d41b7e85f6a1c2d3e4f5061728394a5b6 for that": None,
        "my card 4111 1111 1111 1112 was refused": "my card [CARD] was refused",
        "some 4111111111111112 grains, License 2.0, in 1999": None,
    }
    result = redact_pii(make_corpus_df(spark, list(enumerate(cases))), model).sort(
        "doc_id"
    )
    assert [row.redacted for row in result.collect()] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_prefilters_do_not_drop_candidates(spark, monkeypatch):
    at_variants = (" at ", " @ ", "[at]", " [AT] ", "(at)", " (AT)")
    dot_variants = (".", " dot ", "[dot]", " [DOT] ", "(DOT)", "(dot) ")
    templates = [
        template
        for templates in (
            *UNAMBIGUOUS_TEMPLATES.values(),
            *AMBIGUOUS_TEMPLATES.values(),
        )
        for template in templates
    ]
    templates += [
        f"????{at}?????{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    rng = random.Random(0)
    values = [
        "".join(rng.choice(PLACEHOLDER_ALPHABETS.get(c, c)) for c in template)
        for template in templates
    ]
    texts = [prefix + value for value in values for prefix in ("", "=")]
    docs = select_documents(make_corpus_df(spark, list(enumerate(texts))))

    prefiltered_spans = sorted(find_candidate_spans(docs).collect())
    for prefilter in PREFILTERS:
        monkeypatch.setitem(PREFILTERS, prefilter, "true")

    assert prefiltered_spans == sorted(find_candidate_spans(docs).collect())
    assert {row.doc_id // 2 for row in prefiltered_spans} == set(range(len(values)))


def test_email_with_spelled_out_at_is_redacted_after_context_keyword(spark, model):
    cases = {
        "email: jane at example.com": "email: [EMAIL]",
        "write to jane at example [DOT] com": "write to [EMAIL]",
        "have a look at example.com today": None,
    }
    result = redact_pii(make_corpus_df(spark, list(enumerate(cases))), model).sort(
        "doc_id"
    )
    assert [row.redacted for row in result.collect()] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark, model):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "7 " * 30_000,
        "x@" + "y." * 30_000 + "z",
        "-" * 300_000,
    ]
    rows = [(n, f"{run} key: end@example.org") for n, run in enumerate(runs)]
    result = redact_pii(make_corpus_df(spark, rows), model).collect()
    assert len(result) == len(rows) and all(
        row.redacted.endswith("key: [EMAIL]") for row in result
    )
