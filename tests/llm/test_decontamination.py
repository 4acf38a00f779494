"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from shiftledger.llm import decontamination, queries
from shiftledger.llm.corpus import read_table
from shiftledger.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from shiftledger.llm.simhash import window_fingerprints
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
)

STOCK_PHRASE = "which of the following statements about the passage is true"
ITEMS = [
    f"{STOCK_PHRASE * (i % 2)} {prose(f'item {i}', 10 + 9 * (i // 2))}"
    for i in range(24)
]


def perturb_text(text, position):
    words = text.split()
    words[position % len(words)] = "changed"
    return " ".join(words)


def reference_find_matches(texts, items, config):
    """Yield each window that meets the similarity threshold, with its SimHash Hamming distance."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(config.shingle_words))))

    tokenized_items = list(map(tokenize, items))
    doc_freq = Counter(
        feature
        for item in tokenized_items
        for feature in {*item, *count_shingles(item)}
    )

    def idf_weight(counts):
        inverse_freq = {
            feature: len(items) / max(doc_freq[feature], 1) for feature in counts
        }
        return sum(
            n * round(4 * math.log2(1 + inverse_freq[f])) for f, n in counts.items()
        )

    def simhash(words):
        weighted_hashes = [
            (xxh3_64_intdigest(word.encode()), idf_weight({word: 1})) for word in words
        ]
        return np.array(
            [
                sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
                for bit in range(64)
            ]
        )

    for doc_id, text in enumerate(map(tokenize, texts)):
        for item_id, item in enumerate(tokenized_items):
            item_shingles = count_shingles(item)
            for start in (
                range(max(len(text) - len(item), 0) + 1)
                if count_shingles(text) & item_shingles
                else ()
            ):
                window = text[start : start + len(item)]
                similarity = idf_weight(
                    count_shingles(window) & item_shingles
                ) / idf_weight(count_shingles(window) | item_shingles)
                if similarity >= config.min_similarity:
                    distance = int((simhash(window) != simhash(item)).sum())
                    yield doc_id, item_id, start, len(window), distance, similarity


def test_window_fingerprints_match_weighted_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 60, np.uint64)
    weights = rng.integers(1, 90, 60, np.int16)
    starts = np.array([0, 1, 5, 30, 53])

    def reference_fingerprint(start):
        window = list(
            zip(hashes[start : start + 7].tolist(), weights[start : start + 7].tolist())
        )
        votes = [sum(w if h >> bit & 1 else -w for h, w in window) for bit in range(64)]
        return sum(1 << bit for bit in range(64) if votes[bit] > 0)

    assert window_fingerprints(hashes, weights, starts, 7).tolist() == list(
        map(reference_fingerprint, starts)
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=0), MatchConfig(5, 0.5, 17, 5)]
)
def test_find_leaks_matches_brute_force_within_radius(spark, matching):
    texts = [
        f"{prose(i, 250)} {perturb_text(item, 7 * i)} {prose(-i, 9)}"
        for i, item in enumerate(ITEMS)
    ]
    texts += [ITEMS[3], "", ITEMS[8][:90], ITEMS[8][90:], f"{ITEMS[0]} {ITEMS[0]}"]
    texts += [" ".join(item.split()[i % 3 : -1]) for i, item in enumerate(ITEMS)]
    matches = (
        match
        for match in reference_find_matches(texts, ITEMS, matching)
        if match[4] <= matching.radius
    )
    best_matches = {
        match[:2]: match
        for match in sorted(matches, key=lambda match: (match[5], -match[2]))
    }
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id bigint, text string")
    leaks = find_leaks(
        create_documents_df(spark, list(enumerate(texts))), items, matching
    )
    assert to_multiset(leaks.drop("text_hash")) == Counter(best_matches.values())


def test_candidate_rate_for_random_fingerprints_is_below_one_percent():
    config = MatchConfig()
    candidate_rates = (
        len(config.flips(block)) / 2 ** block.bit_count() for block in config.blocks
    )
    assert sum(candidate_rates) < 0.01


def test_recall_is_at_least_90_percent_after_single_word_edits(spark, samples):
    items = read_table(spark, f"{samples}/sf0.1", "benchmark")
    rows = []
    for item_id, text in items.collect():
        words = text.split()
        before, (word, *after) = words[: len(words) // 2], words[len(words) // 2 :]
        for edit_type, replacement in enumerate((["changed"], [], ["inserted", word])):
            contaminated_text = " ".join(
                [prose(edit_type), *before, *replacement, *after, prose(9)]
            )
            rows.append((3 * item_id + edit_type, contaminated_text))
    leaks = find_leaks(create_documents_df(spark, rows), items).filter(
        "doc_id div 3 = item_id"
    )
    matches_by_edit = to_multiset(leaks.selectExpr("doc_id % 3"))
    assert (
        len(matches_by_edit) == 3
        and min(matches_by_edit.values()) >= 0.9 * len(rows) / 3
    )


def test_short_items_are_matched_or_counted_as_unsearched(spark, tmp_path, caplog):
    rows = [
        (1, f"{prose(1)} Four made-up words! {prose(2)}"),
        (2, "made up words and one more"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_benchmark_df(spark, ["four made up words"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    report = queries.benchmark_leaks(spark, str(tmp_path))
    assert to_multiset(report, "doc_id", "item_id", "n_unsearched_items") == {
        (1, 0, 3): 1,
        (2, None, 3): 1,
    }
    assert "3 benchmark items are too short" in caplog.text


def create_benchmark_df(spark, items=ITEMS):
    edge_case_rows = [
        (90, None),
        (91, ""),
        (92, "one"),
        (None, ITEMS[5]),
        (2, ITEMS[2]),
    ]
    return spark.createDataFrame(
        [*enumerate(items), *edge_case_rows], "item_id bigint, text string"
    )


def test_contaminated_documents_are_reported_and_dropped(either_plan):
    reformatted_item = "!! ".join(ITEMS[4].upper().split()).replace(" ", "\n", 3)
    contaminated_rows = [
        (1, f"{prose(1, 5000)} {ITEMS[2]}"),
        (2, f"“{reformatted_item}” {prose(2)}"),
        (3, f"{prose(3)} {perturb_text(ITEMS[22], 50)}"),
        (None, f"{ITEMS[6]} {ITEMS[0]}"),
    ]
    clean_rows = [
        (5, f"{STOCK_PHRASE} {prose(5)}"),
        (6, ITEMS[22][:300]),
        (1, prose(1)),
        *make_edge_case_rows(),
    ]
    docs = create_documents_df(either_plan, contaminated_rows + clean_rows)
    leaks = find_leaks(docs, create_benchmark_df(either_plan))

    report = build_contamination_report(docs, leaks).collect()
    actual = {row.doc_id: row[2:5] for row in report if row.contaminated}
    assert actual == {1: (1, 2, 5000), 2: (1, 4, 0), 3: (1, 22, 80), None: (2, 0, 37)}
    assert len(report) == len(contaminated_rows + clean_rows)
    assert to_multiset(drop_contaminated(docs, leaks)) == to_multiset(
        create_documents_df(either_plan, clean_rows)
    )


def test_document_shorter_than_item_is_compared_as_single_window(spark):
    item = [f"word{i}" for i in range(59)]
    docs = create_documents_df(
        spark, [(1, " ".join(item[:-1])), (2, " ".join(item[:47]))]
    )
    leaks = find_leaks(
        docs, create_benchmark_df(spark, [" ".join(item)]), MatchConfig(5, 0.8, 17, 5)
    )
    assert to_multiset(leaks, "doc_id", "first_word", "n_words", "similarity") == {
        (1, 0, 58, 54 / 55): 1
    }
    assert to_multiset(drop_contaminated(docs, leaks), "doc_id") == {(2,): 1}


def test_large_benchmark_gives_same_matches_in_single_scan(
    spark, shuffling, monkeypatch
):
    rows = [
        (i, f"{STOCK_PHRASE} {perturb_text(item, 3 * i)}")
        for i, item in enumerate(ITEMS)
    ]
    expected = to_multiset(
        find_leaks(create_documents_df(spark, rows), create_benchmark_df(spark))
    )
    assert any(similarity < 1 for *_, similarity in expected)
    # Simulate a very large benchmark: nothing is broadcast and the prefilter is saturated.
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    rows_read = shuffling.sparkContext.accumulator(0)
    instrumented_rdd = shuffling.sparkContext.parallelize(rows, 3).map(
        lambda row: rows_read.add(1) or row
    )
    docs = shuffling.createDataFrame(instrumented_rdd, "doc_id bigint, text string")
    assert to_multiset(find_leaks(docs, create_benchmark_df(shuffling))) == expected
    assert rows_read.value == len(rows)


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_table_produces_no_leaks(spark, empty):
    docs = create_documents_df(
        spark, [] if empty == "documents" else [(1, ITEMS[0]), (2, None)]
    )
    items = create_benchmark_df(spark).limit(0 if empty == "benchmark" else 100)
    assert to_multiset(drop_contaminated(docs, find_leaks(docs, items))) == to_multiset(
        docs
    )
