import math
import random
import re
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from aforo.llm import jobs
from aforo.llm.suffix_tree import fit_suffix_tree, score_documents
from aforo.runtime import ROWS_PER_TASK, get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_texts,
    prose,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, values

END = " "


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model."""

    def __init__(self, texts, depth=3):
        self.depth = depth
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for length in range(len(context) + 1):
                    self.followers[context[:length]][token] += 1
        self.uses = {
            context: counts.total() for context, counts in self.followers.items()
        }
        informative = [
            context
            for context in self.uses
            if context and self.divergence(context) >= 0.05
        ]
        self.retained = {
            context[: end + 1] for context in informative for end in range(len(context))
        }

    def steps(self, text):
        """Yield (context, token) pairs, with context tokens ordered most recent first."""
        tokens = [END, *spaced_words(text), END]
        for i in range(1, len(tokens)):
            yield tuple(reversed(tokens[max(0, i - self.depth) : i])), tokens[i]

    def divergence(self, context):
        counts = self.followers[context]
        parent_counts = self.followers[context[:-1]]
        bins = [
            (count, parent_counts[token])
            for token, count in counts.items()
            if count >= 5
        ]
        totals = self.uses[context], self.uses[context[:-1]]
        remainder = [
            total - sum(pair[i] for pair in bins) for i, total in enumerate(totals)
        ]
        bins.append(remainder)
        return sum(
            a / totals[0] * math.log(a / totals[0] / (b / totals[1]))
            for a, b in bins
            if a
        )

    def figures(self, text):
        unigram_counts, rows = self.followers[()], []
        for context, token in self.steps(text):
            prob = unigram_prob = (unigram_counts[token] + 1) / (
                self.uses.get((), 0) + len(unigram_counts) + 1
            )
            for suffix in (context[: end + 1] for end in range(len(context))):
                if suffix in self.retained:
                    counts = self.followers[suffix]
                    discounted_count = max(0, counts[token] - 0.9)
                    prob = (discounted_count + 0.9 * len(counts) * prob) / self.uses[
                        suffix
                    ]
            rows.append(
                (1, token in unigram_counts, math.log10(unigram_prob), math.log10(prob))
            )
        return tuple(map(sum, zip(*rows)))


def make_text_with_phrases(rng: random.Random, count: int) -> str:
    """Mix random words with fixed phrases in which a word depends on the one three tokens back."""
    phrases = [
        "Red and the fox runs",
        "blue and the bird sings",
        "the the the",
        "it ends",
    ]
    return " ".join(rng.choice([*phrases, prose(rng, 2)]) for _ in range(count))


@pytest.mark.parametrize("common_counts", [0, 200])
def test_scores_match_reference_implementation(spark, either_route, common_counts):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        make_text_with_phrases(rng, 5000),
        *[make_text_with_phrases(rng, 12) for _ in range(200)] * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "never seen",
        *train_texts[-5:],
        *[make_text_with_phrases(rng, 30) for _ in range(20)],
    ]
    reference = ReferenceSuffixTree(train_texts)

    model = fit_suffix_tree(
        make_documents_from_texts(spark, train_texts), common_counts=common_counts
    )
    assert common_counts / 4 <= len(model.common) <= common_counts < model.rare.count()
    lengths = Counter(row.length for row in model.contexts.filter("retained").collect())
    assert lengths == Counter(map(len, [(), *reference.retained]))
    assert lengths.total() < model.contexts.count() and max(lengths) == 3
    scores_df = score_documents(
        with_conflicting_columns(
            make_documents_from_texts(spark, texts), "salt", "score"
        ),
        model,
    )
    assert_same_rows(
        values(scores_df),
        [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)],
    )


def test_informative_context_is_retained_despite_low_relative_frequency(spark):
    texts = ["red and the fox", "blue and the bird", "seen too seldom"]
    train_texts = [*["tick tock " * 500] * 100, *texts[:2] * 5, *texts[2:] * 4]
    reference = ReferenceSuffixTree(train_texts)
    assert {("red",), ("the", "and", "red")} <= reference.retained and (
        "seen",
    ) not in reference.retained
    assert reference.uses[("red",)] < reference.uses[()] / 20_000
    scores_df = score_documents(
        make_documents_from_texts(spark, texts),
        fit_suffix_tree(make_documents_from_texts(spark, train_texts)),
    )
    assert_same_rows(
        values(scores_df),
        [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)],
    )


def test_rows_with_duplicate_ids_are_scored_separately(spark, either_route):
    model = fit_suffix_tree(make_documents_from_texts(spark, ["a b"]))
    reference = ReferenceSuffixTree(["a b"])
    rows = [(0, "b a"), (1, "a"), (1, "a"), (1, "b b b"), (None, "c"), (None, None)]
    scores_df = score_documents(
        with_conflicting_columns(make_documents(spark, rows), "key", "node"), model
    )
    assert_same_rows(
        values(scores_df), [(doc_id, *reference.figures(text)) for doc_id, text in rows]
    )
    assert reference.figures("a")[:3] == pytest.approx((2, 2, math.log10(4 / 7**2)))


def test_scoring_uses_native_join_and_aggregation(spark, capsys):
    corpus_df = make_documents_from_texts(spark, ["a b"])
    score_documents(
        corpus_df, fit_suffix_tree(corpus_df, depth=1, common_counts=0)
    ).explain()
    plan = capsys.readouterr().out
    assert re.search(r"Join \[gram#\w+\], \[gram#\w+\], Inner", plan)
    assert re.search(r"keys=\[doc_id#\w+\], functions=\[partial_sum", plan)


def test_deep_model_parts_share_one_input_scan(spark):
    rng = random.Random(0)
    read_count = spark.sparkContext.accumulator(0)
    texts = [
        f"{make_text_with_phrases(rng, 12)} {i % 2} a b c d {i % 2}" for i in range(100)
    ]
    corpus_df = make_documents_from_texts(spark, texts)
    reference = ReferenceSuffixTree(texts, depth=5)
    count_reads_udf = udf(lambda text: read_count.add(1) or text, "string")
    with settings(spark, {ROWS_PER_TASK: "30"}):
        model = fit_suffix_tree(corpus_df, depth=5, common_counts=50)
        actual = values(
            score_documents(
                corpus_df.withColumn("text", count_reads_udf("text")), model
            )
        )
    assert model.parts == 3 and max(map(len, reference.retained)) == 5
    assert_same_rows(
        actual,
        [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)],
    )
    assert read_count.value == 2 * len(texts)


def get_scratch_file_sizes(spark) -> dict[Path, int]:
    """Return the size of each file in Spark's local (shuffle) and checkpoint directories."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for root_dir in [
        *disk_manager.localDirsString(),
        get_checkpoint_dir(spark).removeprefix("file:"),
    ]:
        for directory, _, names in Path(root_dir).walk():
            for name in names:
                with suppress(FileNotFoundError):
                    sizes[directory / name] = (directory / name).stat().st_size
    return sizes


def test_shuffle_and_count_files_do_not_accumulate_on_disk(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{5000 ** rng.random():05.0f}" for _ in range(200))
        for _ in range(1000)
    ]
    corpus_df = make_documents_from_texts(spark, texts)
    existing_files = get_scratch_file_sizes(spark)
    with settings(spark, {ROWS_PER_TASK: "3000"}):
        model = fit_suffix_tree(corpus_df)
        scores_df = score_documents(corpus_df, model)
        actual = sorted(values(scores_df))
    remaining_bytes = sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in existing_files
    )
    assert remaining_bytes < 3 * sum(map(len, texts))

    reference = ReferenceSuffixTree(texts)
    assert_same_rows(
        actual[:20],
        [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts[:20])],
    )
    model.folder.remove()
    assert not any(
        model.folder.name in path.parts for path in get_scratch_file_sizes(spark)
    )


def test_empty_model_returns_zero_log_probability(spark):
    scores_df = score_documents(
        make_documents_from_texts(spark, ["a b"]),
        fit_suffix_tree(make_documents_from_texts(spark, [])),
    )
    assert values(scores_df) == [(0, 3, 0, 0, 0)]


def test_job_excludes_held_out_documents_from_training(spark, sample_data):
    rows = pq.read_table(sample_data / "sf0.001" / "documents.parquet").to_pylist()
    held_out_ids = {
        row["doc_id"] for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        row["text"] for row in rows if row["doc_id"] not in held_out_ids
    )
    scores_df = jobs.suffix_tree_scores(spark, str(sample_data / "sf0.001"))
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}
    for row in rows:
        num_tokens, num_known, unigram_score, score = reference.figures(row["text"])
        doc_fields = row["doc_id"], row["doc_id"] in held_out_ids
        expected = (
            *doc_fields,
            num_tokens,
            num_known,
            reference.uses[()],
            unigram_score,
            score,
        )
        assert tuple(scores_by_id.pop(row["doc_id"])) == pytest.approx(
            expected, rel=1e-9
        )
    assert not scores_by_id
