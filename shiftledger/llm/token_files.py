"""Store a corpus as a single token ID stream, compressed in independently decodable blocks.

The `blocks` directory contains Parquet rows, each a segment of consecutive whole documents: their
IDs, their lengths and their range-coded token blocks. Spark commits these files, so task retries
leave no duplicates. `_manifest.json` is written last and records each partition's stream offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64

from shiftledger.llm.batches import (
    ColumnBatch,
    rebatch_by_text_size,
    map_partitions,
    lengths_to_offsets,
    release_memory,
)
from shiftledger.llm.corpus import select_texts
from shiftledger.llm.range_coder import (
    MAX_BLOCK_IDS,
    RECOUNT_INTERVAL,
    decode_block,
    encode_block,
    ids_crc32,
)
from shiftledger.llm.tokenizing import TextEncoder, encoder_for
from shiftledger.sources import files

# Larger batches have a lower ratio of distinct words to total words.
BATCH_TEXT_BYTES = 8 << 20

_SEGMENT_SCHEMA = (
    "offset bigint, n_ids bigint,"
    " doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
)
# (document IDs, token count per document, concatenated token IDs)
_TokenizedBatch = tuple[list, np.ndarray, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    sort_by_id: bool = True,
    block_ids: int = MAX_BLOCK_IDS,
    recount_interval: int = RECOUNT_INTERVAL,
) -> None:
    """Tokenize each document, append `end_id`, and write the token IDs to a new directory.

    Documents are sorted by ascending ID, with nulls last and ties broken by text hash. If
    `sort_by_id` is false, input order is preserved, so a shuffled corpus stays shuffled. Null or
    empty text produces only `end_id`, long documents span multiple blocks, and duplicate rows are
    kept. The tokenizer file is read once, on the driver. A smaller `recount_interval` makes the
    range coder adapt faster, producing smaller files at the cost of a longer runtime.
    """
    spark = docs_df.sparkSession
    definition_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        offset = 0
        tokenized_batches = _tokenize(
            batches, encoder_for(definition_broadcast.value), end_id
        )
        for doc_ids, lengths, token_ids in _group_into_segments(
            tokenized_batches, block_ids
        ):
            chunks = np.split(token_ids, range(block_ids, len(token_ids), block_ids))
            yield {
                "offset": [offset],
                "n_ids": [len(token_ids)],
                "doc_ids": [doc_ids],
                "lengths": [lengths],
                "blocks": [[encode_block(chunk, recount_interval) for chunk in chunks]],
            }
            offset += len(token_ids)

    texts_df = select_texts(docs_df)
    if sort_by_id:
        texts_df = texts_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    segments_df = map_partitions(texts_df, encode_partition, _SEGMENT_SCHEMA)
    segments_df.withColumn("part", spark_partition_id()).write.parquet(
        f"{output_dir}/blocks", compression="none"
    )
    part_sizes = dict(
        _read_segments(spark, output_dir).groupBy("part").sum("n_ids").collect()
    )
    part_offsets = lengths_to_offsets(
        [part_sizes.get(part, 0) for part in range(max(part_sizes, default=-1) + 1)]
    )
    manifest = {
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "n_ids": int(part_offsets[-1]),
        "part_starts": part_offsets[:-1].tolist(),
    }
    files.write_marker(spark, f"{output_dir}/_manifest.json", manifest)


def read_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's `doc_id`, stream offset `start` and token `ids`, including the end ID."""

    def build_ids_column(token_ids: np.ndarray, offsets: np.ndarray) -> ColumnBatch:
        return {"ids": pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))}

    return _read(spark, input_dir, build_ids_column, "ids array<int>")


def read_token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode and verify all blocks; return `doc_id`, `start`, `n_tokens` and `ids_crc32` per document."""

    def build_digest_columns(token_ids: np.ndarray, offsets: np.ndarray) -> ColumnBatch:
        documents = np.split(token_ids, offsets[1:-1])
        return {
            "n_tokens": np.diff(offsets),
            "ids_crc32": [ids_crc32(doc) for doc in documents],
        }

    return _read(
        spark, input_dir, build_digest_columns, "n_tokens bigint, ids_crc32 bigint"
    )


def _read(
    spark: SparkSession,
    input_dir: str,
    build_columns: Callable[[np.ndarray, np.ndarray], ColumnBatch],
    schema: str,
) -> DataFrame:
    manifest = files.read_marker(spark, f"{input_dir}/_manifest.json")
    if manifest is None:
        raise FileNotFoundError(f"{input_dir} holds no complete token files.")
    part_starts = manifest["part_starts"]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            token_ids = np.concatenate(
                [decode_block(block) for block in segment["blocks"]]
            )
            offsets = lengths_to_offsets(segment["lengths"])
            doc_starts = part_starts[segment["part"]] + segment["offset"] + offsets[:-1]
            yield {
                "doc_id": segment["doc_ids"],
                "start": doc_starts,
                **build_columns(token_ids, offsets),
            }

    segments_df = _read_segments(spark, input_dir)
    return map_partitions(
        segments_df, decode_partition, f"doc_id bigint, start bigint, {schema}"
    )


def _read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(f"part int, {_SEGMENT_SCHEMA}").parquet(
        f"{input_dir}/blocks"
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_TokenizedBatch]:
    """Tokenize each batch, releasing memory between the tokenization and compression steps."""
    for batch in rebatch_by_text_size(batches, BATCH_TEXT_BYTES):
        release_memory()
        lengths, token_ids = _append_end_ids(
            encoder.encode(batch["text"].cast(pa.string())), end_id
        )
        release_memory()
        yield batch["doc_id"].to_pylist(), lengths, token_ids


def _append_end_ids(
    token_lists: pa.ListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = token_lists.offsets.to_numpy()
    end_token = np.array([end_id], np.uint32)
    documents = np.split(token_lists.values.to_numpy(), offsets[1:-1])
    token_ids = np.concatenate(
        [chunk for document in documents for chunk in (document, end_token)]
    )
    return np.diff(offsets) + 1, token_ids


def _group_into_segments(
    batches: Iterable[_TokenizedBatch], block_ids: int
) -> Iterator[_TokenizedBatch]:
    """Pack documents into single-block segments. An oversized document gets its own segment."""
    doc_ids = []
    lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, np.uint32)
    for batch_doc_ids, batch_lengths, batch_token_ids in batches:
        doc_ids += batch_doc_ids
        lengths = np.append(lengths, batch_lengths)
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= block_ids:
            end_offsets = np.cumsum(lengths)
            n_docs = max(1, np.searchsorted(end_offsets, block_ids, "right"))
            n_tokens = end_offsets[n_docs - 1]
            yield doc_ids[:n_docs], lengths[:n_docs], token_ids[:n_tokens]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[n_tokens:]
    if doc_ids:
        yield doc_ids, lengths, token_ids
