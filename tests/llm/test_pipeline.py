"""Tests for the corpus pipeline. The low-quality documents and benchmark item are synthetic."""

import random
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from aforo.llm import jobs
from tests.llm.corpus import (
    write_corpus_dir,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import values

JOBS = [
    jobs.ngram_jaccard_join,
    jobs.embedding_near_dedup,
    jobs.token_id_files,
    jobs.license_scan,
    jobs.sentencepiece_round_trip,
    jobs.suffix_tree_scores,
    jobs.balanced_shards,
    jobs.benchmark_decontamination,
    jobs.quality_classifier,
    jobs.language_id,
    corpus_pipeline.run,
]


def ids(df) -> list[int]:
    return [doc_id for (doc_id,) in values(df, "doc_id")]


def test_each_stage_drops_exactly_its_injected_bad_rows(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (i, prose(rng, 150, lang), lang) for i, lang in enumerate(["ka", "gr"] * 60)
    ]
    low_quality_rows = [(200 + i, junk(rng, 150), "ka") for i in range(60)]
    question = prose(rng, 12)
    unknown_lang_text = prose(rng, 150, "ру")
    near_duplicate = apply_random_edits(rng, clean_rows[1][1], 2)
    bad_rows_by_stage = {
        "quality": low_quality_rows,
        "language": [
            (300, unknown_lang_text, None),
            (301, "12 34", "ka"),
            (302, None, "ka"),
        ],
        "near_duplicates": [
            (400, *clean_rows[0][1:]),
            (401, near_duplicate, "gr"),
            clean_rows[2],
        ],
        "decontamination": [
            (500, f"{prose(rng, 70)} {question} {prose(rng, 70)}", "ka")
        ],
    }
    data_dir = write_corpus_dir(
        tmp_path / "all",
        documents=[
            *clean_rows,
            *low_quality_rows,
            *bad_rows_by_stage["near_duplicates"],
            *bad_rows_by_stage["decontamination"],
        ],
        labels=[
            (row[0], int(row in clean_rows)) for row in clean_rows + low_quality_rows
        ],
        benchmark=[(1, question)],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dir = write_corpus_dir(
            tmp_path / name, documents=clean_rows + bad_rows_by_stage[name]
        )
        docs_df = jobs.read_table(spark, stage_dir, "documents")
        docs_df = with_conflicting_columns(
            docs_df, "quality_score", "document", "n_hit"
        )
        filtered_df = stage(spark, docs_df, data_dir)
        assert filtered_df.columns == docs_df.columns
        assert values(filtered_df) == [(*row, *["mine"] * 4) for row in clean_rows]

    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    assert ids(encoded_df.filter("round_trip")) == [row[0] for row in clean_rows]
    assert len(list((tmp_path / "out").iterdir())) == len(corpus_pipeline.STAGES)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert values(job(spark, write_corpus_dir(tmp_path))) == []


def test_job_runs_without_library_installed_on_workers(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from aforo.llm.jobs import license_scan
from aforo.session import open_session
spark = open_session({{"spark.master": "local[1]"}})
print(license_scan(spark, {write_corpus_dir(tmp_path, documents=[(1, "CC BY")])!r}).first().labels)
"""
    command = [sys.executable, "-c", script]
    result = subprocess.run(command, cwd=tmp_path, capture_output=True, timeout=300)
    assert result.stdout.split()[-1:] == [b"cc-by"], result.stderr.decode()[-2000:]
