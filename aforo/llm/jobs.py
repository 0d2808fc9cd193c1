"""Jobs that run each corpus operator on the full tables in a data directory.

The directory holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Each job returns
one row per document or vector. Tokenizer files are loaded from ``$TOKENIZER_DIR`` by default.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    zeroifnull,
)

from aforo.llm.decontamination import with_contamination
from aforo.llm.embedding_dedup import cluster_embeddings
from aforo.llm.jaccard import cluster_by_jaccard
from aforo.llm.language import fit_language_models, with_language
from aforo.llm.licenses import with_licenses
from aforo.llm.quality import fit_quality_model, with_quality_score
from aforo.llm.sentence_pieces import with_piece_ids
from aforo.llm.sharding import document_size, with_shards, write_shards
from aforo.llm.suffix_tree import fit_suffix_tree, score_documents
from aforo.llm.token_files import read_token_files, write_token_files
from aforo.runtime import resolve_output_dir

# Documents scoring below this are classified as low quality. Set under 0.5 to keep borderline cases.
MIN_QUALITY_SCORE = 0.3

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), width, threshold
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity and flag the one to keep per cluster."""
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold)
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as binary token files and read back each document's offset and checksum."""
    output_dir = resolve_output_dir(spark, out)
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, tokenizer_file or tokenizer_path(BYTE_BPE_FILE), end_id
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_scan(
    spark: SparkSession, data_dir: str, containment: float = 0.85
) -> DataFrame:
    """Detect license phrases and notices in each document.

    The ``base`` columns and the two word positions describe exact phrase matches. ``labels`` also
    includes templates contained in any block. ``score`` is the best match score, or 0 if none.
    """
    documents = read_table(spark, data_dir, "documents")
    matches = concat("phrases", "blocks")
    return with_licenses(documents, containment=containment).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        _concat_distinct_labels(col("phrases.label")).alias("base_labels"),
        _concat_distinct_labels(matches["label"]).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    documents = read_table(spark, data_dir, "documents")
    return checked_piece_ids(
        documents, model_file or tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def checked_piece_ids(documents: DataFrame, model_file: str) -> DataFrame:
    return with_piece_ids(documents, model_file).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=7)
    model = fit_suffix_tree(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out: str | None = None, shards: int = 16
) -> DataFrame:
    """Write the corpus as shards of similar byte size and read back each document's location.

    ``law`` names the balancing criterion. Changing the shard count moves every boundary, so
    ``grown_shard`` is always null.
    """
    sharded = with_shards(read_table(spark, data_dir, "documents"), shards)
    return write_shards(sharded, resolve_output_dir(spark, out)).select(
        "doc_id",
        document_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and spans."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("spans").alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a neural network trained with 20% of labels held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_quality_score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using character models trained with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    return with_language(
        documents, fit_language_models(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_bits").alias("bits"),
        col("lang_rejected").alias("rejected"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check fold membership deterministically by the id's CRC32. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
