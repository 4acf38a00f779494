"""Check CRC32 checksums against zlib and importance sampling against a pure-Python reference."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from shiftledger.llm import queries
from shiftledger.llm.resampling import (
    FeatureHasher,
    sample_by_importance,
    fit_importance_model,
    filter_sampled,
)
from shiftledger.llm.span_crc import BLOCK_BYTES, span_crc32
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    lower,
    make_edge_case_rows,
    prose,
)


def reference_resample(rows, target_rows, hashing, percent):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def hash_ngrams(text):
        words = tokenize(text)
        ngram_sizes = range(1, hashing.max_words + 1)
        ngrams = (
            " ".join(words[i : i + n])
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % hashing.n_buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(b for _, text in corpus for b in hash_ngrams(text))
        for corpus in (rows, target_rows)
    )
    n_raw = raw_counts.total() + hashing.n_buckets
    n_target = target_counts.total() + hashing.n_buckets
    scored_rows = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored_rows.append(
            (
                len(tokenize(text)) < 20,
                doc_id,
                len(ratios),
                weight,
                weight + gumbel_noise,
            )
        )
    scored_rows.sort(key=lambda row: (row[0], -row[4], row[1] is None, row[1] or 0))
    sample_size = sum(not row[0] for row in scored_rows) * percent // 100
    return Counter(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored_rows, 1)
    )


def test_span_crc32_matches_zlib_for_any_length():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 3_000_000, np.uint8)
    lengths = np.array(
        [*range(5 * BLOCK_BYTES + 2), 0, 4096, 4097, 99_999, 2_000_000, 0]
    )
    starts = rng.integers(0, 1000, len(lengths))
    expected = [
        zlib.crc32(data[start : start + n]) for start, n in zip(starts, lengths)
    ]
    assert span_crc32(data, starts, lengths).tolist() == expected
    assert not len(span_crc32(data[:0], starts[:0], lengths[:0]))


@pytest.mark.parametrize(
    "hashing", [FeatureHasher(), FeatureHasher(max_words=3, n_buckets=97)]
)
def test_sample_matches_brute_force(shuffling, hashing):
    rows = [
        (i, prose(i, 10 + i % 40).title()) for i in range(120)
    ] + make_edge_case_rows()
    rows += [
        (500, "a_b-c9 @[`{ Z/0:"),
        (501, "ends in a word"),
        (502, "begins with one"),
    ]
    target_rows = [(i, prose(i, 30)) for i in range(5)] + [(5, None), (6, "")]
    docs_df = create_documents_df(shuffling, rows)
    sample_df = sample_by_importance(
        docs_df,
        fit_importance_model(
            docs_df, create_documents_df(shuffling, target_rows), hashing
        ),
        95,
    )
    actual = to_multiset(sample_df, "doc_id", "n_features", "weight", "score", "rank")
    assert actual == reference_resample(rows, target_rows, hashing, 95)


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    rows = [
        (i, prose(i, 40).replace("a", "q" if i % 10 == 0 else "a")) for i in range(200)
    ]
    target_rows = [(i, prose(f"target {i}").replace("a", "q")) for i in range(100)]
    docs_df = create_documents_df(spark, rows)
    sampled_docs_df = filter_sampled(
        docs_df,
        sample_by_importance(
            docs_df,
            fit_importance_model(docs_df, create_documents_df(spark, target_rows)),
        ),
    )
    assert to_multiset(sampled_docs_df) == to_multiset(
        docs_df.filter("doc_id % 10 = 0")
    )


def test_breaks_score_ties_by_smallest_id(spark):
    rows = [(i, "word " * 20) for i in range(400)]
    docs_df = create_documents_df(spark, rows)
    hashing = FeatureHasher(n_buckets=1)
    sample_df = sample_by_importance(
        docs_df, fit_importance_model(docs_df, docs_df, hashing), percent=50
    )
    expected = reference_resample(rows, rows, hashing, 50)
    assert len({score for *_, score, rank in expected if rank}) < 200
    assert (
        to_multiset(sample_df, "doc_id", "n_features", "weight", "score", "rank")
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")], [(1, prose(1))]])
def test_handles_empty_target_and_corpora_without_words(spark, rows):
    docs_df = create_documents_df(spark, rows)
    sample_df = sample_by_importance(
        docs_df,
        fit_importance_model(docs_df, create_documents_df(spark, [])),
        percent=100,
    )
    actual = to_multiset(sample_df, "doc_id", "n_features", "weight", "score", "rank")
    assert actual == reference_resample(rows, [], FeatureHasher(), 100)


def test_query_matches_reference_sql(spark, samples):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{samples}/sf0.01/{table}.parquet'"
        )
    expected = Counter(
        connection.execute(queries.get_reference_sql("importance_sample")).fetchall()
    )
    assert (
        to_multiset(queries.importance_sample(spark, f"{samples}/sf0.01")) == expected
    )
