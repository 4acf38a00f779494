"""Helpers for reading corpus tables and joining results back to their source documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, lit, transform, xxhash64

from shiftledger.operators.skew import SaltedKey
from shiftledger.sources import files
from shiftledger.sources.database import create_empty_df
from shiftledger.sources.scratch import new_scratch_path

BROADCAST_LIMIT_KEY = "spark.shiftledger.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 8 << 20

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any extra columns."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        text_or_empty(docs).alias("text"),
        *extra_columns,
    )


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the `select_texts` columns plus `text_hash`, which completes the document key."""
    return select_texts(
        docs, xxhash64(text_or_empty(docs)).alias("text_hash"), *extra_columns
    )


def join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to `results` on the document key, dropping the right side's key columns."""
    text_hash_matches = xxhash64(text_or_empty(docs)) == results["text_hash"]
    joined = docs.join(
        results, docs["doc_id"].eqNullSafe(results["doc_id"]) & text_hash_matches, how
    )
    return joined.drop(*(results[name] for name in DOCUMENT_KEY))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` uses it repeatedly or inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum stored size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config that deletes shuffle files after each action."""
    cleanup_session = spark.newSession()
    inherited_conf = cleanup_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            cleanup_session.conf.set(name, value)
    cleanup_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    return cleanup_session


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Rebind `df` to a shuffle cleanup session. A union inherits the session of its left side."""
    return create_empty_df(
        create_shuffle_cleanup_session(df.sparkSession), df.schema
    ).union(df)


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame written to shared storage, so it survives executor loss and has a known size."""

    rows: DataFrame
    n_bytes: int
    folder: str

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the table in another Spark session."""
        return spark.read.schema(self.rows.schema).parquet(self.folder)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The table as a join input: broadcast if it is small, otherwise shuffled."""
        return broadcast(self.rows) if self.is_small else self.rows


def materialize(df: DataFrame) -> MaterializedTable:
    """Compute `df` once and store the result as Parquet."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "corpus")
    df.write.parquet(folder)
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(folder), files.size(spark, folder), folder
    )


def deduplicate_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each distinct `text` with its `text_hash` and the minimum of each extra column.

    Only duplicated texts are aggregated, and partial aggregation shuffles each once per task.
    """
    keyed_texts = select_keyed_texts(docs, *(docs[name] for name in extra_columns))
    duplicate_hashes = materialize(
        keyed_texts.groupBy("text_hash").count().filter("count > 1")
    )
    with_counts = join_on_text_hash(keyed_texts, duplicate_hashes, "left")
    duplicate_groups = with_counts.filter("count > 1").groupBy("text_hash", "text")
    deduplicated = duplicate_groups.agg(
        F.max("count"), *(F.min(name).alias(name) for name in extra_columns)
    )
    columns = ["text_hash", "text", *extra_columns]
    return (
        with_counts.filter("count IS NULL")
        .select(*columns)
        .union(deduplicated.select(*columns))
    )


def join_on_text_hash(
    df: DataFrame, lookup_table: MaterializedTable, how: str
) -> DataFrame:
    """Join `select_keyed_texts` output to a table with one row per `text_hash`, salting hot keys."""
    if lookup_table.is_small:
        return df.join(lookup_table.lookup, "text_hash", how)
    return SaltedKey(df, "text_hash", "doc_id").join(df, lookup_table.rows, how)
