"""Generate annotated training sentences for corpora without PII labels. All values are synthetic.

In a template, ``#`` stands for a digit, ``%`` for a hexadecimal digit, ``?`` for a lowercase letter
and ``^`` for an uppercase letter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.llm.personal_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    UNITS,
)

# Templates labelled as PII unless the context indicates otherwise.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "?????? [at] ????? [dot] com",
        "???.????(at)????.org",
        "????? at ???? dot net",
    ),
    "ip": (
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8:%%%::%%%%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "phone": ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
    "national_id": ("###-##-####",),
    "bank_account": ("^^## #### #### #### #### ##", "^^##^^^^##############"),
    "secret": (
        "^^^^#^^^^#^^^^^#^^^^",
        "^^^^^^^^#^^^^^^^^^^^",
        "??_^?#^??^#?^^?#??^?#^?^??#^",
    ),
}
# Templates labelled as PII only after a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("???? at ??????.com",),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": ("##########", "### ### ####", "###-####", "0## ########", "0###/######"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "1#.0#.19##", "#/2#/19##"),
    "secret": ("%" * 18, "%" * 32, "%" * 40, "%" * 64, "??????#", "^????##!??"),
}
# Templates never labelled as PII.
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "#####",
    "19##-20##",
    "#.#.#",
    "###.##",
    "9##.7##.#.##",
    "+# ##",
)
FILLER_PHRASES = (
    "",
    "and so",
    "as you can see",
    "Please note",
    "that is all.",
    "und dann",
    "voici",
    "y luego",
)
CONNECTORS = (" ", " ", ": ", " is ", "=", ' = "', " number ", " me on ")
PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}


def generate_annotated_sentences(spark: SparkSession, count: int = 4_000) -> DataFrame:
    """Generate deterministic rows of ``doc_id``, ``text`` and annotated PII ``spans``.

    Each sentence places one value after a context keyword for its kind, after a negative keyword,
    before a unit, or among neutral words, so neither format nor context alone determines the label.
    """
    template_specs = [
        (kind, template, True)
        for kind, templates in UNAMBIGUOUS_TEMPLATES.items()
        for template in templates
    ]
    template_specs += [
        (kind, template, False)
        for kind, templates in AMBIGUOUS_TEMPLATES.items()
        for template in templates
    ]
    template_specs += [(None, template, False) for template in NON_PII_TEMPLATES]
    kinds, templates, unambiguous_flags = zip(*template_specs)
    keyword_patterns = [
        CONTEXT_KEYWORDS.get(kind, "|".join(CONTEXT_KEYWORDS.values()))
        for kind in kinds
    ]
    samples = spark.range(count, numPartitions=1).withColumns(
        {
            "kind": _random_choice(kinds, "format"),
            "is_evident": _random_choice(unambiguous_flags, "format"),
            "value": _fill_template(_random_choice(templates, "format")),
            "setting": _random_choice(
                ("cue",) * 3 + ("neutral",) * 3 + ("counter_cue", "unit"), "setting"
            ),
        }
    )

    context_type = F.col("setting")
    value = F.col("value")
    context_word = (
        F.when(
            context_type == "cue",
            _random_word(_random_choice(keyword_patterns, "format")),
        )
        .when(context_type == "counter_cue", _random_word(F.lit(NEGATIVE_KEYWORDS)))
        .otherwise(_random_choice(FILLER_PHRASES, "word"))
    )
    prefix = F.concat(
        _random_choice(FILLER_PHRASES, "opening"),
        F.lit(" "),
        context_word,
        _random_choice(CONNECTORS, "link"),
    )
    unit_suffix = F.concat(F.lit(" "), _random_word(F.lit(UNITS)))
    filler_suffix = F.concat(
        _random_choice((" ", ". ", ", "), "stop"),
        _random_choice(FILLER_PHRASES, "closing"),
    )
    is_pii_sql = """kind IS NOT NULL AND (setting = 'cue' OR setting = 'neutral' AND (
        is_evident OR kind = 'card' AND luhn_check(regexp_replace(value, '[^0-9]', ''))))"""
    span = F.struct(
        "kind",
        *alias_columns(start=F.length(prefix), end=F.length(prefix) + F.length(value)),
    )
    return samples.select(
        F.col("id").alias("doc_id"),
        F.concat(
            prefix,
            value,
            F.when(context_type == "unit", unit_suffix).otherwise(filler_suffix),
        ).alias("text"),
        F.array_compact(F.array(F.when(F.expr(is_pii_sql), span))).alias("spans"),
    )


def _random_int(upper_bound: Column | int, *salts: Column) -> Column:
    return F.pmod(F.xxhash64("id", *salts), F.lit(upper_bound)).cast("int")


def _random_choice(choices: Sequence, salt: str) -> Column:
    return F.lit(list(choices))[_random_int(len(choices), F.lit(salt))]


def _random_word(alternatives: Column) -> Column:
    words = F.split(F.replace(alternatives, F.lit("?")), r"\|")
    return words[_random_int(F.array_size(words), F.lit("word"))]


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(item) for pair in PLACEHOLDER_ALPHABETS.items() for item in pair)
    )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(alphabets[symbol], symbol)
        return F.substr(
            alphabet, _random_int(F.length(alphabet), position) + 1, F.lit(1)
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
