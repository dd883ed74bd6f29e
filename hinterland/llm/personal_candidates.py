"""Extract candidate PII spans and their format and context features, entirely in Spark SQL.

Every regex is possessive or bounded, so text of any length is scanned in linear time.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "bank_account",
    "birth_date",
    "secret",
)
BASE_PII_KINDS = PII_KINDS[:4]
TEXT_KEY_COLUMNS = ("doc_id", "text_hash")
CONTEXT_CHARACTERS = 32


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` applied to texts that pass the prefilter named by ``clue``.

    Matches that satisfy the ``is_valid`` SQL predicate are always treated as PII.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: str = "false"


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| @ | at )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot |\.)"
_DOMAIN_PART = rf"[A-Za-z0-9-]{{1,63}}+{_DOT}"

# Prefilters are only an optimization: any text a generator matches must also pass its prefilter.
PREFILTERS = {
    "digit": "text RLIKE '[0-9]'",
    "at_sign": "contains(text, '@')",
    "assignment": "contains(text, '=') OR contains(text, ':')",
    "spelled": f"text RLIKE r'{_AT}{_DOMAIN_PART}'",
}
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        f"value RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'",
    ),
    CandidateGenerator(
        "card",
        "digit",
        "[0-9](?:[ -]?[0-9])++",
        "digits BETWEEN 12 AND 19 AND luhn = 1",
    ),
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", "digits BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        "spelled",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+{_AT}"
        rf"(?:{_DOMAIN_PART}){{1,4}}[a-z]{{2,12}}\b",
    ),
    CandidateGenerator(
        "ip",
        "assignment",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card", "digit", r"[0-9](?<!\w.)[0-9]{3}(?:[ ./-]?[0-9]{4}){3}\b"
    ),
    CandidateGenerator(
        "phone", "digit", r"[(0-9](?<!\w.)[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}\b"
    ),
    CandidateGenerator(
        "national_id", "digit", r"[0-9](?<!\w.)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"
    ),
    CandidateGenerator(
        "bank_account",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "birth_date",
        "digit",
        r"[0-9](?<!\w.)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}\b",
    ),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w-])(?=[\w-]{16})(?![0-9-]{16})[A-Za-z_-]*+[0-9][\w-]*+",
    ),
    CandidateGenerator("secret", "assignment", r"""(?<=[=:] ?["']?)[^\s"',;=]{6,}+"""),
)

# Preceding keywords that indicate a span's PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write to|contact|courriel|correo",
    "ip": "ip|ipv6|host|server|client|connected from",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil",
    "national_id": "ssn|social security|tax id|passport|ausweis|dni",
    "bank_account": "iban|account|bank|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
    "secret": "password|passwd|pwd|token|secret|key|bearer|passwort|mot de passe|contraseña",
}
# Preceding keywords and trailing units that indicate a span is not PII.
NEGATIVE_KEYWORDS = (
    "order|invoice|isbn|version|serial|tracking|commit|sha256|md5|part|ticket|published"
)
UNITS = "%|€|usd|eur|km|kg|units|points|bytes"


def _count_matches(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern))


def _is_preceded_by(keywords: str) -> Column:
    """Check whether a keyword closely precedes the span, with no digit or newline in between."""
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^0-9\n]*\z"
    )


def _build_features() -> dict[str, Column]:
    value, kind = F.col("value"), F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]+", "")
    keyword_checks = (
        F.when(kind == name, _is_preceded_by(keywords))
        for name, keywords in CONTEXT_KEYWORDS.items()
    )
    return {f"is_{name}": kind == name for name in PII_KINDS} | {
        "length": F.length(value),
        "digits": F.length(digits),
        "luhn": F.call_function("luhn_check", digits),
        "digit_groups": _count_matches("[0-9]+"),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "upper_case": _count_matches("[A-Z]"),
        "lower_case": _count_matches("[a-z]"),
        "spaces": _count_matches(" "),
        "dashes": _count_matches("-"),
        "dots": _count_matches(r"\."),
        "brackets": _count_matches(r"[()\[\]]"),
        "has_cue": F.coalesce(*keyword_checks),
        "has_counter_cue": _is_preceded_by(NEGATIVE_KEYWORDS),
        "has_unit": F.col("after").rlike(rf"(?i)^ ?(?:{UNITS})(?!\p{{L}})"),
        "is_assigned": F.col("before").rlike(r"""[=:] ?["']?\z"""),
        "continues_left": F.col("before").rlike(r"(?:[0-9][ .-]?|[A-Za-z])\z"),
        "continues_right": F.col("after").rlike("^(?:[ .-]?[0-9]|[A-Za-z])"),
    }


def feature_names() -> list[str]:
    return list(_build_features())


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return each generator's leftmost non-overlapping matches.

    Matches from different generators may overlap. Each row has the ``TEXT_KEY_COLUMNS``,
    ``generator``, ``kind``, ``start``, ``end``, the feature columns and ``is_base``, which is true
    if the span matches a strict pattern and passes its validation check.
    """
    value, gap = F.col("value"), F.col("gap")
    matches = _extract_matches(texts).select(
        *TEXT_KEY_COLUMNS,
        "generator",
        "number",
        "value",
        *alias_columns(
            advance=F.length(gap) + F.length(value),
            before=F.right(gap, F.lit(CONTEXT_CHARACTERS)),
            after=F.left("next_gap", F.lit(CONTEXT_CHARACTERS)),
        ),
    )
    match_window = Window.partitionBy(*TEXT_KEY_COLUMNS, "generator").orderBy("number")
    end = F.sum("advance").over(match_window).cast("int")
    kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
        F.col("generator")
    ]
    spans = matches.distinct().withColumns({"end": end, "kind": kind})

    features = {
        name: feature.cast("int") for name, feature in _build_features().items()
    }
    validation_cases = " ".join(
        f"WHEN {i} THEN {generator.is_valid}"
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    )
    return spans.withColumns(features).selectExpr(
        *TEXT_KEY_COLUMNS,
        "generator",
        "kind",
        "end - length AS start",
        "end",
        f"CASE generator {validation_cases} END AS is_base",
        *features,
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return each match with the unmatched text on either side, used to compute its offsets."""
    scans = []
    for generator in CANDIDATE_GENERATORS:
        values = F.regexp_extract_all("text", F.lit(generator.pattern), 0)
        scan = F.struct(
            *alias_columns(values=values, gaps=F.split("text", generator.pattern))
        )
        scans.append(
            F.when(F.col(generator.clue) & F.col("text").rlike(generator.pattern), scan)
        )

    with_prefilters = texts.selectExpr(
        "*", *(f"{predicate} AS {name}" for name, predicate in PREFILTERS.items())
    )
    scanned = with_prefilters.select(
        "doc_id", *alias_columns(text_hash=F.xxhash64("text"), scans=F.array(*scans))
    )
    matches_sql = """flatten(transform(scans, (scan, generator) -> coalesce(
        transform(scan.values, (value, number) -> named_struct(
            'generator', generator, 'number', number, 'value', value,
            'gap', scan.gaps[number], 'next_gap', scan.gaps[number + 1])),
        array())))"""
    return scanned.selectExpr(*TEXT_KEY_COLUMNS, f"inline({matches_sql})")
