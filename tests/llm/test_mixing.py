"""Test that source mixing reaches its target proportions with deterministic Poisson sampling."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col

from shiftledger.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import to_multiset, create_documents_df, make_edge_case_rows


def poisson_pmf(k, mean):
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


def reference_poisson_quantile(probability, mean):
    cdf = 0.0
    for k in count():
        cdf += poisson_pmf(k, mean) if mean else 1
        if cdf > probability:
            return k


def create_skewed_df(spark, partitions=3):
    sources = ["web"] * 9000 + ["books"] * 900 + [None] * 100
    return create_documents_df(
        spark, [(i, f"text {i}", name) for i, name in enumerate(sources)], partitions
    )


def test_poisson_quantile_matches_reference_across_means(spark):
    cases = [
        (u, m)
        for u in (1e-9, 0.01, 0.3, 0.5, 0.999999)
        for m in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    df = spark.createDataFrame(cases, "u double, mean double")
    quantiles = df.select("*", poisson_quantile(col("u"), col("mean")))
    assert quantiles.collect() == [
        (*case, reference_poisson_quantile(*case)) for case in cases
    ]


def test_sampling_rates_use_explicit_weights_or_temperature_scaling(spark):
    def collect_rates(docs, **options):
        return dict(
            compute_sampling_rates(docs, **options).select("source", "rate").collect()
        )

    rows = [(1, "x" * 81, "big"), (2, "x" * 9, None), (3, None, "blank")]
    docs = create_documents_df(spark, rows)
    sqrt_rates = collect_rates(docs, size=docs["n_chars"])
    assert sqrt_rates == pytest.approx(
        {"big": 0.75 * 90 / 81, None: 0.25 * 90 / 9, "blank": 1}
    )
    weighted_rates = collect_rates(
        docs, weights={"big": 1, None: 3, "absent": 5}, epochs=2
    )
    assert weighted_rates == pytest.approx({"big": 1.5, None: 4.5, "blank": 0})
    assert set(collect_rates(docs, weights={}).values()) == {0}
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, weights={"big": -1})


def test_poisson_sampling_reaches_target_proportions(either_plan):
    docs = create_skewed_df(either_plan)
    mixed = mix_sources(
        docs, compute_sampling_rates(docs, {"web": 5, "books": 3, None: 2})
    ).collect()
    source_counts = Counter(row.document.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 5000, "books": 3000, None: 2000}, rel=0.07
    )
    copy_counts = Counter(
        row.document.doc_id for row in mixed if row.document.source == "web"
    )
    for k in (1, 2, 3):
        fraction = sum(n == k for n in copy_counts.values()) / 9000
        assert fraction == pytest.approx(poisson_pmf(k, 5 / 9), abs=0.015)


def test_shuffle_order_is_global_and_independent_of_partitioning(spark, shuffling):
    def collect_shuffled(docs, seed=0):
        mixed = mix_sources(docs, compute_sampling_rates(docs), seed)
        return mixed.select("shuffle_key", "document.doc_id", "copy").collect()

    baseline = collect_shuffled(create_skewed_df(spark))
    assert (
        baseline == sorted(baseline) == collect_shuffled(create_skewed_df(shuffling, 5))
    )
    assert max(row.doc_id for row in baseline[:50]) > 9000
    assert baseline != collect_shuffled(create_skewed_df(spark), seed=1)


def test_upsamples_single_document_at_high_rate(spark):
    docs = create_documents_df(spark, [(1, "rare", "tiny")])
    copies = [
        row.copy
        for row in mix_sources(
            docs, compute_sampling_rates(docs, epochs=5000)
        ).collect()
    ]
    assert sorted(copies) == list(range(len(copies)))
    assert len(copies) == pytest.approx(5000, rel=0.06)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_edge_case_rows_are_upsampled_unchanged(spark, rows):
    docs = create_documents_df(spark, rows)
    mixed = mix_sources(
        docs, compute_sampling_rates(docs, epochs=25, size=docs["n_chars"])
    )
    assert set(to_multiset(mixed, "document.*")) == set(to_multiset(docs))
