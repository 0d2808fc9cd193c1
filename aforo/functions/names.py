"""Normalized join keys for matching different spellings of a place name.

The warehouse itself compares names exactly. Only the map and the audits use these keys.
"""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
)

# Accented vowels normalized by the coverage audit, and their unaccented equivalents.
ACCENTED_VOWELS = "áéíóúü"
PLAIN_VOWELS = "aeiouu"

# Patterns used by `match_key` to strip combining marks and collapse word separators.
COMBINING_MARKS = "[\u0300-\u036f]"
SEPARATORS = "[^a-z0-9]+"


def fold_accents(name_col: Column | str) -> Column:
    """Lowercase and strip vowel accents, preserving ñ, punctuation, whitespace and nulls."""
    return translate(lower(name_col), ACCENTED_VOWELS, PLAIN_VOWELS)


def match_key(name_col: Column | str) -> Column:
    """Normalize a name to single-spaced, unaccented, lowercase ASCII words. Null becomes empty."""
    source_chars, ascii_chars = _build_ascii_translation()
    without_marks = regexp_replace(coalesce(name_col, lit("")), COMBINING_MARKS, "")
    return trim(
        regexp_replace(
            translate(without_marks, source_chars, ascii_chars), SEPARATORS, " "
        )
    )


def spanish_sort_keys(name_col: str) -> list[Column]:
    """Return sort keys for Spanish collation, breaking ties by code point."""
    return [collate(name_col, "es"), col(name_col)]


@cache
def _build_ascii_translation() -> tuple[str, str]:
    """Build ``translate`` arguments mapping characters to their lowercase ASCII base letters.

    Spark has no Unicode decomposition. This mapping produces the same match key, because any
    unmapped character is either already normalized or treated as a separator either way.
    """
    translation = {}
    for character in map(chr, range(0x10000)):
        base = re.sub(
            COMBINING_MARKS, "", unicodedata.normalize("NFD", character)
        ).lower()
        if base != character and base.isascii() and base.isalpha():
            translation[character] = base
    return "".join(translation), "".join(translation.values())
