import re
import sys
import unicodedata

from aforo.functions.names import fold_accents, match_key, spanish_sort_keys
from tests.support import table, values


def reference_name_key(name: str) -> str:
    unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name))
    return " ".join(re.findall("[a-z0-9]+", unaccented.lower()))


def test_match_key_matches_nfd_reference_for_all_assigned_characters(spark):
    characters = map(chr, range(1, sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    names = [
        "x".join(assigned[start : start + 200])
        for start in range(0, len(assigned), 200)
    ]
    for name, key in values(
        table(spark, zip(names), "name string"), "name", match_key("name")
    ):
        assert key == reference_name_key(name)


def test_fold_accents_and_match_key_differ_on_tildes_punctuation_and_null(spark):
    expected = [
        (None, None, ""),
        (" Peñón  A. GÜERO", " peñon  a. guero", "penon a guero"),
        ("A\u0301lamo", "a\u0301lamo", "alamo"),
    ]
    names_df = table(spark, [row[:1] for row in expected], "name string")
    assert values(names_df, "name", fold_accents("name"), match_key("name")) == expected
    normalized_twice = fold_accents(fold_accents("name")), match_key(match_key("name"))
    assert values(names_df, "name", *normalized_twice) == expected


def test_sort_keys_follow_spanish_collation(spark):
    expected = [
        " z",
        "1",
        "a z",
        "alamo",
        "Alamo",
        "A\u0301lamo",
        "Álamo",
        "Nube",
        "Ñandú",
        "Olmo",
    ]
    sorted_df = table(spark, zip(reversed(expected)), "name string").orderBy(
        *spanish_sort_keys("name")
    )
    assert [row.name for row in sorted_df.collect()] == expected
