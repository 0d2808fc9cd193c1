"""Helpers for building small test corpora. All words and languages are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aforo.definitions import build_definition_query
from tests.support import assert_same_rows, table, values

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "na", "mi", "ro", "sa", "shi"],
    "gr": ["grö", "sch", "ung", "ber", "ein", "tz", "pfä", "ich", "ver", "st"],
    "ру": ["ра", "по", "ни", "ст", "ов", "ка", "ль", "же", "ты", "вы"],
}

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?! 12 … 34",
    "İSTANBUL ÉCOLE Straße ǅ",
    "no break space 　 and\x0bvertical\x0ctab\x1cseparator\x00null",
    "😀 𝒳𝒴 漢字かな é ",
    "  leading and   trailing  ",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(chance: random.Random, words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    random_words = (
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (chance.random() < 0.1) for word in random_words)


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text with all caps, symbol noise or a few repeated words."""
    clean_words = prose(chance, words).split()
    noisy_variants = [
        [word.upper() + "!!" for word in clean_words],
        [word + chance.choice("#$%") * 3 for word in clean_words],
        [clean_words[i // 40] for i in range(words)],
    ]
    return " ".join(chance.choice(noisy_variants))


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        i = chance.randrange(len(words))
        words[i : i + chance.randint(0, 1)] = [
            f"w{chance.randrange(99)}"
        ] * chance.randint(0, 1)
    return " ".join(words)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    )


def plain_words(text: str | None) -> list[str]:
    return [match[0] for match in find_word_matches(text)]


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each of ``names``, plus one whose name contains a dot."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "a.b")])


def write_corpus_dir(path: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet files under ``path``. Omitted tables are written empty."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    }
    path.mkdir(exist_ok=True)
    for name, column_types in schemas.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            path / f"{name}.parquet",
        )
    return str(path)


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches a query in ``aforo/llm/sql`` on that query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(build_definition_query(query_name))
        assert_same_rows(values(result_df, *expected.columns), expected.fetchall())
