"""Column expressions for text normalization, value mapping and data masking."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ligatures that have no canonical decomposition but are commonly expanded to ASCII.
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}

# Hangul syllables are decomposed algorithmically (Unicode standard, section 3.12).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_LEADING_CONSONANTS = [chr(code_point) for code_point in range(0x1100, 0x1113)]
_HANGUL_VOWELS = [chr(code_point) for code_point in range(0x1161, 0x1176)]
_HANGUL_TRAILING_CONSONANTS = [
    "",
    *(chr(code_point) for code_point in range(0x11A8, 0x11C3)),
]

_END_OF_DECOMPOSABLE_PLANES = 0x30000


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Return all characters that canonically decompose to one base plus marks, and their bases."""
    composed, bases = [], []
    for character in map(chr, range(_END_OF_DECOMPOSABLE_PLANES)):
        if not unicodedata.decomposition(character):
            continue
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part for part in decomposed if unicodedata.category(part)[0] != "M"
        )
        if len(base) == 1 and base != character:
            composed.append(character)
            bases.append(base)
    return "".join(composed), "".join(bases)


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.split(F.lit("\n".join(values)), "\n")


def _decompose_hangul(text: Column) -> Column:
    def decompose_syllable(character: Column) -> Column:
        index = F.ascii(character) - _HANGUL_SYLLABLES.start
        jamo = F.concat(
            F.get(
                _string_array_literal(_HANGUL_LEADING_CONSONANTS),
                (index / (len(_HANGUL_VOWELS) * len(_HANGUL_TRAILING_CONSONANTS))).cast(
                    "int"
                ),
            ),
            F.get(
                _string_array_literal(_HANGUL_VOWELS),
                (index / len(_HANGUL_TRAILING_CONSONANTS)).cast("int")
                % len(_HANGUL_VOWELS),
            ),
            F.get(
                _string_array_literal(_HANGUL_TRAILING_CONSONANTS),
                index % len(_HANGUL_TRAILING_CONSONANTS),
            ),
        )
        return F.when(index.between(0, len(_HANGUL_SYLLABLES) - 1), jamo).otherwise(
            character
        )

    has_syllable = text.rlike(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}]"
    )
    decomposed = F.array_join(F.transform(F.split(text, ""), decompose_syllable), "")
    return F.when(has_syllable, decomposed).otherwise(text)


def normalize_text(column: str) -> Column:
    """Normalize a text column into a case- and accent-insensitive matching key.

    Lowercases the text, applies canonical decomposition, strips combining marks and expands
    ligatures. Whitespace is preserved. ASCII-only text is just lowercased.
    """
    lowercased = F.lower(column)
    normalized = F.regexp_replace(
        F.translate(_decompose_hangul(lowercased), *_build_base_letter_mapping()),
        r"\p{M}",
        "",
    )
    for ligature, expansion in LIGATURES.items():
        normalized = F.replace(normalized, F.lit(ligature), F.lit(expansion))
    return F.when(F.octet_length(column) == F.length(column), lowercased).otherwise(
        normalized
    )


def map_values(column: str, labels: Mapping[str, str]) -> Column:
    """Map column values using ``labels``, leaving unmapped values and nulls unchanged."""
    mapping = F.map_from_arrays(
        _string_array_literal(list(labels)),
        _string_array_literal(list(labels.values())),
    )
    return F.coalesce(F.try_element_at(mapping, F.col(column)), F.col(column))


def mask(column: str, prefix: str, num_visible: int) -> Column:
    """Mask a value as ``prefix`` plus its last ``num_visible`` characters, preserving nulls."""
    return F.concat(F.lit(prefix), F.right(column, F.lit(num_visible)))


def bucketize(
    value: Column, upper_bounds: Sequence[tuple[int, str]], overflow_label: str
) -> Column:
    """Return the label of the first bucket whose upper bound is >= ``value``, preserving nulls."""
    case_expr = F.when(value.isNull(), None)
    for bound, label in upper_bounds:
        case_expr = case_expr.when(value <= bound, label)
    return case_expr.otherwise(overflow_label)


def small_integer(text: Column) -> Column:
    """Parse ``text`` as an integer; return null unless it consists of one to nine digits."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
