"""Read and write a tokenised corpus as flat binary files that a training loop can memory-map.

Each part covers a ``doc_id`` range and consists of three headerless little-endian files:

- ``part-N.tokens``: concatenated token ids, as uint16 if all fit and uint32 otherwise
- ``part-N.offsets``: each document's start offset, then the final end offset, 64 bits each
- ``part-N.doc_ids``: document ids as int64, with the minimum value representing null

The Parquet table ``manifest`` is written last and lists the parts. Its ``base``, a prefix sum, is
the number of tokens in all earlier parts, so the parts can be written in parallel and still be
addressed as one sequence. Task retries are idempotent: they write the same bytes to the same paths.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from aforo.llm.arrays import from_byte_buffers, to_list_array
from aforo.llm.histogram_sort import find_splitters, sort_key
from aforo.llm.sharding import document_size
from aforo.llm.storage import open_random_access, read_bytes, written
from aforo.llm.tasks import (
    BATCH_BYTES,
    NULL_ID_SENTINEL,
    Batches,
    select_id_and_text,
    map_batches,
    slice_by_size,
    iter_text_batches,
)
from aforo.llm.token_ids import TokenEncoder
from aforo.operators.ordering import with_running_total
from aforo.sources.files import Files

_PARTS = "part long, token_bytes long, documents long, tokens long"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    encode_special_tokens: bool = False,
    part_bytes: int = 64 * 2**20,
) -> None:
    """Encode each text, append ``end_id`` and write to a new directory in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null ids sort first, and rows with the same id
    are ordered deterministically by text hash. Each part holds about ``part_bytes`` of text, or
    less if cores would otherwise be idle. Empty input produces an empty manifest. See
    `TokenEncoder` for ``encode_special_tokens``.
    """
    spark = documents.sparkSession
    output_dir = Files(spark, output_dir).qualified(output_dir)
    if Files(spark, output_dir).names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    encoder = TokenEncoder(read_bytes(tokenizer_file).decode(), encode_special_tokens)
    dtype = np.dtype("<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_part(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            part = first_batch["part"][0].as_py()
            text_batches = iter_text_batches(chain([first_batch], batches))
            counts = _write_part(
                _part_path_prefix(output_dir, part),
                text_batches,
                broadcast_encoder.value,
                end_id,
                dtype,
            )
            manifest_entry = {"part": part, "token_bytes": dtype.itemsize} | counts
            yield pa.RecordBatch.from_pylist([manifest_entry])

    keyed_df = select_id_and_text(documents).withColumn(
        "key", sort_key(col("doc_id"), xxhash64("text"))
    )
    num_cores = spark.sparkContext.defaultParallelism
    splitters = find_splitters(
        keyed_df, "key", document_size(), num_cores, part_bytes, tolerance=0.1
    )
    part_stats = map_batches(
        splitters.exchange(keyed_df, "key", "part").drop("key"), write_part, _PARTS
    )
    cumulative_stats = with_running_total(
        part_stats, [], ["part"], col("tokens"), "base"
    )
    cumulative_stats.withColumn("base", col("base") - col("tokens")).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, and token ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    input_dir = Files(spark, input_dir).qualified(input_dir)

    def read_parts(batches: Batches) -> Batches:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            dtype = np.dtype(f"<u{part['token_bytes']}")
            for doc_ids, offsets, token_ids in _read(
                _part_path_prefix(input_dir, part["part"]), dtype
            ):
                batch_offsets = offsets - offsets[0]
                int32_ids = token_ids.astype("<i4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                        "start": part["base"] + offsets[:-1],
                        "ids": (
                            from_byte_buffers(int32_ids, 4 * batch_offsets)
                            if packed
                            else to_list_array(int32_ids, batch_offsets)
                        ),
                    }
                )

    manifest = spark.read.schema(f"{_PARTS}, base long").parquet(
        f"{input_dir}/manifest"
    )
    partitioned_manifest = manifest.repartitionById(
        max(1, manifest.count()), col("part").cast("int")
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        partitioned_manifest, read_parts, f"doc_id long, start long, ids {ids_type}"
    )


def _part_path_prefix(directory: str, part: int) -> str:
    return f"{directory}/part-{part:07d}"


def _write_part(
    path_prefix: str,
    batches: Batches,
    encoder: TokenEncoder,
    end_id: int,
    dtype: np.dtype,
) -> dict[str, int]:
    num_documents = num_tokens = 0
    with (
        written(f"{path_prefix}.tokens") as token_file,
        written(f"{path_prefix}.offsets") as offset_file,
        written(f"{path_prefix}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            ends = encoded.offsets.to_numpy()[1:].astype(np.int64)
            token_ids = np.insert(encoded.values.to_numpy(), ends, end_id)
            token_file.write(token_ids.astype(dtype))
            offset_file.write(
                (num_tokens + ends + np.arange(1, len(ends) + 1)).astype("<u8")
            )
            id_file.write(
                batch["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy().astype("<i8")
            )
            num_documents, num_tokens = num_documents + len(batch), num_tokens + len(
                token_ids
            )
    return {"documents": num_documents, "tokens": num_tokens}


def _read(
    path_prefix: str, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, offsets and token ids of one part, in batches of documents."""
    doc_ids = np.frombuffer(read_bytes(f"{path_prefix}.doc_ids"), "<i8")
    with (
        open_random_access(f"{path_prefix}.offsets") as offset_file,
        open_random_access(f"{path_prefix}.tokens") as token_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        if (
            len(offsets) != len(doc_ids) + 1
            or token_file.size() != offsets[-1] * dtype.itemsize
        ):
            raise OSError(f"the files of {path_prefix} do not fit together")
        for row_slice in slice_by_size(np.diff(offsets) * dtype.itemsize, BATCH_BYTES):
            batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
            token_buffer = token_file.read_buffer(
                (batch_offsets[-1] - batch_offsets[0]) * dtype.itemsize
            )
            yield doc_ids[row_slice], batch_offsets, np.frombuffer(token_buffer, dtype)
