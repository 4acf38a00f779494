"""Cluster near-duplicate documents as connected components of SimHash fingerprints by Hamming distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, min_by, struct, xxhash64

from shiftledger.llm.batches import ColumnBatch, map_text_batches
from shiftledger.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from shiftledger.llm.hamming_links import hamming_links
from shiftledger.llm.simhash import text_fingerprint
from shiftledger.operators.components import connected_components
from shiftledger.operators.skew import join_aggregate

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's key, `fingerprint`, `component_id` and `is_first` flag.

    The component id is the smallest id in the cluster, or null if all its ids are null. `is_first`
    marks the cluster's representative: the document with that id, with ties broken by the smallest
    text hash. Texts without words have fingerprint 0 and so share a cluster. Fingerprints are
    deduplicated for the search, so any number of exact copies costs the same there as one document.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> ColumnBatch:
        encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = np.array(
            [text_fingerprint(text, shingle_words) for text in encoded_texts], np.uint64
        )
        return {
            **{key: batch[key] for key in DOCUMENT_KEY},
            "fingerprint": fingerprints.view(np.int64),
        }

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    fingerprints_df = materialize(
        map_text_batches(select_keyed_texts(docs), fingerprint_batch, schema)
    ).rows
    components = connected_components(
        hamming_links(fingerprints_df, max_distance), "fingerprint"
    )
    clustered_df = fingerprints_df.join(components, "fingerprint", "left").select(
        *fingerprints_df.columns,
        coalesce("component", "fingerprint").alias("component"),
        struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY).alias("rank"),
    )
    representatives = clustered_df.groupBy("component").agg(
        F.min("rank").alias("first")
    )
    return join_aggregate(
        clustered_df, representatives, ["component"], "inner"
    ).selectExpr(
        *fingerprints_df.columns,
        "first.doc_id AS component_id",
        "rank <=> first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the representative with all its columns.

    If several rows share its id and text, keep the one that sorts first when cast to a string.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    key_counts = clusters.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_df = join_on_document_key(docs, duplicate_keys.lookup, "left_anti")
    tied_keys = duplicate_keys.rows.filter("is_first")
    if tied_keys.isEmpty():
        return unique_df
    tied_df = join_on_document_key(docs, materialize(tied_keys).lookup, "left_semi")
    row_struct = struct("*")
    deduplicated_df = tied_df.groupBy(
        tied_df["doc_id"], xxhash64(text_or_empty(tied_df))
    ).agg(min_by(row_struct, row_struct.cast("string")).alias("row"))
    return unique_df.union(deduplicated_df.select("row.*"))
