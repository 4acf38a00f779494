"""Queries that run each operator with production settings on the full tables of a corpus directory."""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from shiftledger.llm.common_lines import drop_common_lines
from shiftledger.llm.corpus import read_table
from shiftledger.llm.decontamination import (
    build_contamination_report,
    find_leaks,
    find_skipped_items,
)
from shiftledger.llm.embedding_duplicates import cluster_embeddings
from shiftledger.llm.identifiers import IDENTIFIER_KINDS
from shiftledger.llm.junk_pages import find_junk_urls
from shiftledger.llm.language_model import score_documents
from shiftledger.llm.mixing import mix_sources, compute_sampling_rates
from shiftledger.llm.near_duplicates import cluster_near_duplicates
from shiftledger.llm.quality import (
    fit_quality_model,
    evaluate_quality,
    build_labelled_corpus,
)
from shiftledger.llm.repeated_passages import drop_repeated_passages
from shiftledger.llm.resampling import sample_by_importance, fit_importance_model
from shiftledger.llm.sanitising import sanitise
from shiftledger.llm.token_files import read_token_digests, write_token_files
from shiftledger.llm.url_filter import UrlRule, classify_urls
from shiftledger.sources.files import exists
from shiftledger.sources.scratch import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
N_FOLDS, HELD_OUT_FOLD = 7, 2
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the production tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files in id order, and return each document's token digest."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, source, "documents")
    write_token_files(docs, output, get_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID)
    return read_token_digests(spark, output)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, source, "documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id")


def common_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a digest of the remaining text."""
    cleaned_df = drop_common_lines(read_table(spark, source, "documents"))
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source's text by the square root of its size."""
    docs = read_table(spark, source, "documents")
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, size=docs["n_chars"]))
    columns = (
        f"document.{name}" for name in ("doc_id", "text", "lang", "source", "n_chars")
    )
    return mixed_df.select(*columns, "copy", "shuffle_key")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by kind, all modified spans and the sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return sanitise(read_table(spark, source, "documents")).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("generalised"),
        count_spans("removed"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark contamination and closest matching item.

    Also includes the number of benchmark items that were too short to search for.
    """
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    report = build_contamination_report(docs, find_leaks(docs, benchmark))
    return report.withColumn(
        "n_unsearched_items", lit(find_skipped_items(benchmark).count())
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a trigram model trained with one of seven folds held out."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    docs = read_table(spark, source, "documents")
    return score_documents(docs, ~fold.eqNullSafe(HELD_OUT_FOLD)).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return the text and removed spans."""
    return drop_repeated_passages(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "bigint(size(removed)) AS n_removed_spans",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed_chars",
        "removed",
        "text",
        "removed_kinds",
    )


def url_verdicts(
    spark: SparkSession, source: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify each page by the URL rules, falling back to a blocklist of `url` values.

    Defaults to the corpus's `blocklist` table or, if there is none, the URLs that served only junk.
    """
    pages = read_table(spark, source, "pages")
    if blocklist is None:
        has_blocklist = exists(spark, f"{source}/blocklist.parquet")
        blocklist = (
            read_table(spark, source, "blocklist")
            if has_blocklist
            else find_junk_urls(pages)
        )
    return classify_urls(pages, blocklist, URL_RULES)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using labels to pick trusted text."""
    docs = read_table(spark, source, "documents")
    corpus = build_labelled_corpus(docs, read_table(spark, source, "labels"))
    return evaluate_quality(docs, fit_quality_model(corpus))


def importance_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's weight, score and rank in a 10% sample drawn to resemble the benchmark."""
    docs = read_table(spark, source, "documents")
    sample_df = sample_by_importance(
        docs, fit_importance_model(docs, read_table(spark, source, "benchmark"))
    )
    return sample_df.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster, with the recall measured by the audit."""
    return cluster_embeddings(read_table(spark, source, "embeddings"))
