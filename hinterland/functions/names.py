"""Place name normalisation and transliteration for matching across spelling variants."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName, as_column

# Cyrillic and Greek letters in alphabetical order, mapped by position to the closest Latin sound.
_CYRILLIC = "абвгґдђеєжзиіјклљмнњопрстћуфхцчџшщыэюя"
_CYRILLIC_TO_LATIN = "abvggddeezziijkllmnnoprstcufhcczssyeua"
_GREEK = "αβγδεζηθικλμνξοπρσςτυφχψω"
_GREEK_TO_LATIN = "avgdezitiklmnxoprsstyfhpo"

# Latin letters with no Unicode decomposition, mapped by position to an ASCII base letter.
_SPECIAL_LATIN = "ßæðøþđħıłœ"
_SPECIAL_LATIN_TO_ASCII = "sadotdhilo"

# Combining marks, apostrophes, and the Cyrillic hard and soft signs.
_IGNORED_CHARS = "".join(map(chr, range(0x300, 0x370))) + "'’ʼъь"

# Canonical forms for spellings that vary between romanisations: literals first, then regexes.
_PHONETIC_REPLACEMENTS = {
    "ph": "f",
    "kh": "h",
    "x": "ks",
    "q": "k",
    "w": "v",
    "j": "i",
    "y": "i",
}
_PHONETIC_PATTERNS = (
    ("(s)(?:hch|ch|z)|t?(c)[hz]|([szt])h|i+(?=[aeou])", "$1$2$3"),
    ("t[sz]", "c"),
    (r"(\p{L})\1+", "$1"),
    (r"[^\p{L}\p{N}]+", " "),
)


def _build_transliteration_table() -> tuple[str, str]:
    """Map Cyrillic, Greek and Latin letters, with or without accents, to ASCII letters."""
    char_map = dict(
        zip(
            _CYRILLIC + _GREEK + _SPECIAL_LATIN,
            _CYRILLIC_TO_LATIN + _GREEK_TO_LATIN + _SPECIAL_LATIN_TO_ASCII,
            strict=True,
        )
    )
    for letter in map(chr, range(0xC0, 0x2000)):
        base = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base != letter and (base.isascii() or base in char_map):
            char_map[letter] = char_map.get(base, base)
    return "".join(char_map), "".join(char_map.values())


_LETTERS, _PLAIN_LETTERS = _build_transliteration_table()


def name_key(name: ColumnOrName) -> Column:
    """Trim and lowercase the name, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(name), F.lit("")))


def name_variants() -> Column:
    """Return an array of the record's name, ASCII name and alternate names. May contain nulls."""
    alternate_names = F.split(F.coalesce("alternatenames", F.lit("")), ",")
    return F.concat(F.array("name", "asciiname"), alternate_names)


def with_one_deletion(text: ColumnOrName) -> Column:
    """Return an array of the text followed by its distinct single-character deletions."""
    text = as_column(text)
    positions = F.sequence(F.length(text) + 1, F.lit(1))
    return F.array_distinct(
        F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))
    )


def romanise(name: ColumnOrName, char_map: Mapping[str, str]) -> Column:
    """Lowercase the name and transliterate it using ``char_map``, whose values may be any length.

    An elided article, as in ``D'Aby``, is split into a separate word.
    """
    # Use private-use placeholders for longer replacements, so no rule rewrites another's output.
    multi_char_values = sorted({text for text in char_map.values() if len(text) != 1})
    placeholders = {text: chr(0xE000 + i) for i, text in enumerate(multi_char_values)}
    romanised = F.regexp_replace(F.lower(name), r"^(\p{L})['’ʼ]", "$1 ")
    romanised = F.translate(
        romanised,
        "".join(char_map),
        "".join(placeholders.get(t, t) for t in char_map.values()),
    )
    for text, placeholder in placeholders.items():
        romanised = F.replace(romanised, F.lit(placeholder), F.lit(text))
    return romanised


def sound_skeleton(name: ColumnOrName) -> Column:
    """Build a Latin phonetic key that is insensitive to script, accents and romanisation.

    ``Москва``, ``Moskva`` and ``Moskwa`` all become ``moskva``. Other scripts are not transliterated.
    """
    phonetic_key = F.translate(F.lower(name), _LETTERS + _IGNORED_CHARS, _PLAIN_LETTERS)
    for spelling, canonical in _PHONETIC_REPLACEMENTS.items():
        phonetic_key = F.replace(phonetic_key, F.lit(spelling), F.lit(canonical))
    for pattern, replacement in _PHONETIC_PATTERNS:
        phonetic_key = F.regexp_replace(phonetic_key, pattern, replacement)
    return F.trim(phonetic_key)
