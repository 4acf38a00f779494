"""Test n-gram model scores and weights against an in-memory reference and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shiftledger.llm import count_exchange, ngram_counts, queries
from shiftledger.llm.language_model import FitConfig, fit_weights, score_documents
from shiftledger.llm.ngram_counts import count_ngrams
from tests.llm.corpora import (
    create_documents_df,
    lower,
    make_edge_case_rows,
    split_words,
)


def generate_markov_text(seed, n_words=60):
    """Generate text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-1] + 5 * word_ids[-2]) % 12
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["<start>", "<start>", *split_words(lower(text)), "<end>"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def tally(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def get_context_bucket(context_count):
    return (context_count.bit_length() + 1) // 2


def interpolate_probability(estimates, weights, vocab_size):
    probability = 1 / (vocab_size + 1)
    for bucket_weights, (count, context_count) in zip(weights, estimates):
        weight = bucket_weights[get_context_bucket(context_count)]
        probability = (
            weight * count / max(context_count, 1) + (1 - weight) * probability
        )
    return probability


def test_scores_match_reference_model(either_plan):
    rows = [(i, generate_markov_text(i)) for i in range(150)] + make_edge_case_rows()
    docs = create_documents_df(either_plan, rows)
    is_training = col("doc_id") % 5 != 0
    weights = fit_weights(count_ngrams(docs, is_training, 3))
    counts, context_counts = tally(text for doc_id, text in rows if (doc_id or 0) % 5)
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def reference_score(doc_id, text):
        token_estimates = [
            [(counts[g], context_counts[g[:-1]]) for g in ngrams]
            for ngrams in extract_ngrams(text)
        ]
        base_score = sum(
            math.log10((estimates[0][0] + 1) / (n_tokens + vocab_size + 1))
            for estimates in token_estimates
        )
        score = sum(
            math.log10(interpolate_probability(estimates, weights, vocab_size))
            for estimates in token_estimates
        )
        n_known = sum(estimates[0][0] > 0 for estimates in token_estimates)
        return (
            doc_id,
            bool((doc_id or 0) % 5),
            len(token_estimates),
            n_known,
            n_tokens,
            base_score,
            score,
        )

    def sort_rows(results):
        return sorted(
            results, key=lambda row: (row[0] is None, row[0] or 0, round(row[5], 3))
        )

    scored = score_documents(docs, is_training, chunk_bytes=3000).collect()
    expected = sort_rows(reference_score(*row) for row in rows)
    assert [tuple(row) for row in sort_rows(scored)] == [
        pytest.approx(row) for row in expected
    ]


def test_weights_maximise_leave_one_document_out_likelihood(spark):
    texts = [generate_markov_text(i) for i in range(120)]
    weights = fit_weights(
        count_ngrams(create_documents_df(spark, list(enumerate(texts))), lit(True), 3)
    )
    counts, context_counts = tally(texts)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    held_out = []
    for text in texts:
        doc_counts, doc_context_counts = tally([text])
        held_out += [
            [
                (
                    counts[g] - doc_counts[g],
                    context_counts[g[:-1]] - doc_context_counts[g[:-1]],
                )
                for g in ngrams
            ]
            for ngrams in extract_ngrams(text)
        ]

    def mean_log_likelihood(candidate_weights):
        return np.mean(
            [
                math.log(
                    interpolate_probability(estimates, candidate_weights, vocab_size)
                )
                for estimates in held_out
            ]
        )

    fitted_log_likelihood = mean_log_likelihood(weights)
    for order in range(3):
        for power in (0.3, 3):
            perturbed_weights = weights.copy()
            perturbed_weights[order] **= power
            assert mean_log_likelihood(perturbed_weights) < fitted_log_likelihood + 1e-3
    assert fitted_log_likelihood > mean_log_likelihood(0.5 * (weights > 0)) + 0.05


def test_held_out_documents_are_scored_but_excluded_from_training(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    def score_corpus(name, rows):
        create_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return sorted(
            queries.language_model_scores(spark, f"{tmp_path}/{name}").collect()
        )

    rows = [(i, generate_markov_text(i)) for i in range(200)]
    scored = score_corpus("all", rows)
    held_out = [row for row in scored if row.held_out]
    assert [row.doc_id for row in held_out] == list(filter(is_held_out, range(200)))
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )
    training_only = score_corpus(
        "training", [row for row in rows if not is_held_out(row[0])]
    )
    assert training_only == [row for row in scored if not row.held_out]


def test_multi_stage_count_exchange_preserves_scores_and_bounds_rows_per_chunk(
    spark, monkeypatch
):
    docs = create_documents_df(
        spark, [(i, generate_markov_text(i)) for i in range(150)]
    )
    original_conf = spark.conf.getAll
    expected = sorted(
        score_documents(docs, col("doc_id") > 9, 2, chunk_bytes=1500).collect()
    )
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 700)
    monkeypatch.setattr(count_exchange, "FAN_OUT", 3)
    assert (
        sorted(score_documents(docs, col("doc_id") > 9, 2, chunk_bytes=1500).collect())
        == expected
    )
    counts = count_ngrams(docs, lit(True), 1, chunk_bytes=1500)
    assert counts.answers[0].rows.count() <= 3 * len(counts.chunks)
    assert spark.conf.getAll == original_conf


def test_fit_is_stable_at_higher_resolution_and_warns_if_not_converged(spark, caplog):
    counts = count_ngrams(
        create_documents_df(spark, [(i, generate_markov_text(i)) for i in range(120)]),
        lit(True),
        3,
    )
    high_resolution_weights = fit_weights(counts, FitConfig(resolution=16))
    assert high_resolution_weights == pytest.approx(fit_weights(counts), abs=0.1)
    assert "converged" not in caplog.text
    fit_weights(counts, FitConfig(max_iterations=2))
    assert "haven't converged" in caplog.text


def test_handles_empty_corpus_and_empty_training_set(spark):
    assert score_documents(create_documents_df(spark, []), lit(True)).collect() == []
    untrained_scores = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(False), order=2
    )
    assert untrained_scores.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]
