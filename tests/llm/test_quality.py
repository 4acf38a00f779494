"""Test quality metrics against a pure-Python reference and the classifier on held-out labels."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh64_intdigest

from shiftledger.llm.corpus import read_table
from shiftledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
    build_labelled_corpus,
    build_paired_corpus,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def reference_hash_buckets(text, n_buckets):
    words = [word.encode() for word in split_words(text)]
    unigram_hashes = [xxh64_intdigest(word, 42) for word in words]
    bigram_hashes = [
        xxh64_intdigest(next_word, seed)
        for seed, next_word in zip(unigram_hashes, words[1:])
    ]
    return [value % n_buckets for value in unigram_hashes + bigram_hashes]


def spam(seed):
    return "$$$ ".join(prose(seed).upper().split())


def test_metrics_match_reference(spark):
    fillers = [" ".join(f"w{i}" for i in range(n)) for n in (39, 40)]
    texts = [f"a b c d e {filler} a b c d e" for filler in fillers]
    texts += [
        "a " * 5,
        "a " * 6,
        "a b " * 9,
        "x\n \n \nx\nx \n\nx",
        "<b>#1 & 100%</b> | *$ 😀",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = create_documents_df(spark, rows)
    scored = evaluate_quality(
        docs, fit_quality_model(build_paired_corpus(docs, docs.limit(0)))
    )
    expected_metrics = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    ]
    assert to_multiset(scored) == Counter(
        (*row, not row[-1], 0.0, False) for row in expected_metrics
    )


def test_scores_are_mean_log_likelihood_ratios(either_plan):
    rows = [(i, spam(i) if i % 5 == 0 else prose(i)) for i in range(100)] + [
        (None, None)
    ]
    docs = create_documents_df(either_plan, rows)
    labels = [(i, int(i % 5 > 0), None if i % 2 else 0) for i in [*range(50), 1]]
    labels = either_plan.createDataFrame(
        [*labels, (60, None, 0), (61, 1, 1)], "doc_id bigint, quality int, toxic int"
    )
    model = fit_quality_model(build_labelled_corpus(docs, labels), 4096)
    paired_corpus = build_paired_corpus(
        docs, docs.filter("doc_id < 50 AND doc_id % 5 > 0")
    )
    assert to_multiset(fit_quality_model(paired_corpus, 4096).ratios) == to_multiset(
        model.ratios
    )

    raw_counts = Counter(
        bucket for _, text in rows for bucket in reference_hash_buckets(text, 4096)
    )
    trusted_counts = Counter(
        b for i, text in rows[:50] if i % 5 for b in reference_hash_buckets(text, 4096)
    )
    scale = trusted_counts.total() / raw_counts.total()

    def reference_score(text):
        ratios = [
            (trusted_counts[b] + 5) / (raw_counts[b] * scale + 5)
            for b in reference_hash_buckets(text, 4096)
        ]
        return sum(map(math.log, ratios)) / max(len(ratios), 1)

    scored = evaluate_quality(docs, model).collect()
    expected = {doc_id: reference_score(text) for doc_id, text in rows}
    assert {row.doc_id: row.score for row in scored} == pytest.approx(
        expected, abs=1e-4
    )
    assert {row.doc_id for row in scored if row.kept} == {
        i for i in range(100) if i % 5
    }
    assert to_multiset(drop_low_quality(docs, model)) == to_multiset(
        docs.filter("doc_id % 5 > 0")
    )


@pytest.mark.parametrize("lang", ["other", None])
def test_language_without_trusted_text_is_flagged_and_falls_back_to_base_rules(
    spark, lang
):
    # Synthetic data: prose resembling the trusted text, spam, and prose with a disjoint vocabulary.
    foreign_texts = [
        " ".join(f"q{word}" for word in prose(i).split()) for i in range(20)
    ]
    unlabelled_texts = [
        *map(prose, range(60, 70)),
        *map(spam, range(20)),
        *foreign_texts,
    ]
    rows = [(i, prose(i), "main") for i in range(60)]
    rows += [(i, text, lang) for i, text in enumerate(unlabelled_texts, 60)]
    rows += [(110, "too short", lang), (111, spam(0), "main")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_quality_model(build_paired_corpus(docs, docs.filter("doc_id < 40")))
    scored = evaluate_quality(docs, model).collect()
    assert {row.doc_id for row in scored if row.kept} == set(range(110))
    assert {row.doc_id for row in scored if not row.is_modelled} == set(range(60, 111))
    assert {row.doc_id for row in scored if row.score < -0.1} - {110} == {
        *range(70, 110),
        111,
    }


def test_labelled_corpus_deduplicates_texts_and_rows(either_plan):
    rows = [(1, prose(1)), (2, prose(2)), *[(3, prose(3))] * 300]
    rows += [(i, prose(2)) for i in range(4, 99)]
    labels = either_plan.createDataFrame(
        [(50, 1, 0)] * 2, "doc_id bigint, quality int, toxic int"
    )
    corpus = to_multiset(
        build_labelled_corpus(create_documents_df(either_plan, rows), labels),
        "text",
        "is_trusted",
    )
    assert corpus == {(prose(1), None): 1, (prose(2), True): 1, (prose(3), None): 1}


def test_predicts_held_out_labels(spark, samples):
    docs, labels = (
        read_table(spark, f"{samples}/sf0.01", name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        build_labelled_corpus(docs, labels.filter("doc_id % 2 = 0"))
    )
    scored = evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        scored.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.1


def test_handles_empty_corpus(spark):
    docs = create_documents_df(spark, [])
    assert (
        evaluate_quality(
            docs, fit_quality_model(build_paired_corpus(docs, docs))
        ).collect()
        == []
    )
