"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Run it as ``python corpus_pipeline.py DATA_DIR OUT``. Each stage reads the previous stage's
output. All stages except the last only filter rows and preserve the input schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from aforo.llm import jobs
from aforo.llm.decontamination import with_contamination
from aforo.llm.jaccard import without_near_duplicates
from aforo.llm.language import fit_language_models, with_language
from aforo.llm.quality import fit_quality_model, with_quality_score
from aforo.runtime import resolve_output_dir
from aforo.session import open_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``; keep all rows if there are no labels."""
    model = fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    scored_df = with_quality_score(_nest_source_row(docs), model)
    return scored_df.filter(col("quality_score") >= jobs.MIN_QUALITY_SCORE).select(
        "document.*"
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in any language labelled in the corpus, or all rows if none is labelled.

    Texts without letters are dropped. A null or incorrect ``lang`` does not exclude a document.
    """
    language_models = fit_language_models(docs)
    if not language_models.names:
        return docs
    return (
        with_language(_nest_source_row(docs), language_models)
        .filter("NOT lang_rejected")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return without_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with the ``benchmark`` table."""
    scanned_df = with_contamination(
        _nest_source_row(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter("n_hit = 0").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return jobs.checked_piece_ids(
        docs, jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )


STAGES = [
    ("quality", drop_junk),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply `STAGES` to ``documents``, writing each result to a Parquet directory under ``out``."""
    output_dir = resolve_output_dir(spark, out)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the source row in a struct so added columns cannot overwrite it."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    print(f"{run(open_session(), *sys.argv[1:]).count()} documents encoded")
