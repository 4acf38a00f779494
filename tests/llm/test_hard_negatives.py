"""Test hard negative mining against a reference that sorts all candidates for each anchor."""

import math
import random
from collections import Counter

import pytest

from shiftledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpora import to_multiset
from tests.llm.embeddings import (
    make_invalid_rows,
    create_embeddings_df,
    is_valid_vector,
)


def reference_hard_negatives(anchors, rows, config):
    def quantize_valid_rows(records):
        return [
            (vec_id, [math.floor(config.scale * x) for x in vector], label)
            for vec_id, vector, label in records
            if None not in (vec_id, label)
            and is_valid_vector(vector)
            and max(vector, default=0) < 1e20
        ]

    triplets = Counter()
    candidates = quantize_valid_rows(rows)
    for anchor_id, anchor, anchor_label in quantize_valid_rows(anchors):
        scored = [
            (sum(x * y for x, y in zip(anchor, v)), i, label)
            for i, v, label in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row[:2] for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id in positives[: config.n_positives]:
            low, high = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets[
                    anchor_id, positive_id, rank, negative_id, positive_score, score
                ] += 1
    return triplets


def make_tied_rows():
    """Build rows with few distinct component values to force ties. About a third share one vector."""
    rng = random.Random(0)

    def random_vector():
        return (
            [rng.randint(-9, 9) / 512 for _ in range(4)]
            if rng.random() > 1 / 3
            else [2**-7] * 4
        )

    return [
        (i, random_vector(), rng.choice([0, 0, 0, 1, 1, 2, i // 8]))
        for i in range(-20, 280)
    ]


@pytest.mark.parametrize(
    ("mining", "block_rows"),
    [
        (MiningConfig(), 40),
        (MiningConfig(12, 2, 30, 110, scale=1024), 1000),
        (MiningConfig(1, 50, 0, 95), 100),
    ],
)
def test_negatives_match_brute_force(shuffling, mining, block_rows):
    rows = [
        *make_tied_rows(),
        *make_invalid_rows(),
        (None, [1.0], 0),
        (400, [1.0], None),
        (404, [], 1),
    ]
    rows += [
        *rows[:12],
        (8, [0.5, 0.25], 2),
        (408, [0.0] * 4, 77),
        (412, [2.0**100], 0),
    ]
    anchors = [row for row in rows if row[0] is None or row[0] % 4 == 0]
    input_dfs = create_embeddings_df(shuffling, anchors), create_embeddings_df(
        shuffling, rows
    )
    expected = reference_hard_negatives(anchors, rows, mining)
    assert (
        expected
        and to_multiset(mine_hard_negatives(*input_dfs, mining, block_rows)) == expected
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(i, [2.0**21, (i % 7) / 256], i % 2) for i in range(20)]
    embeddings = create_embeddings_df(spark, rows)
    assert to_multiset(
        mine_hard_negatives(embeddings, embeddings)
    ) == reference_hard_negatives(rows, rows, MiningConfig())


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [(i, [score / 256], int(i > 1)) for i, score in scores.items()]
    result = mine_hard_negatives(
        create_embeddings_df(spark, [(0, [1 / 256], 0)]),
        create_embeddings_df(spark, rows),
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
    ]
    assert [sql_type for _, sql_type in result.dtypes] == [
        *["bigint"] * 2,
        "int",
        *["bigint"] * 3,
    ]


def test_empty_anchors_or_candidates_return_empty_result(spark):
    non_empty_df = create_embeddings_df(spark, make_tied_rows())
    empty_df = create_embeddings_df(spark, [])
    assert (
        mine_hard_negatives(empty_df, non_empty_df).isEmpty()
        and mine_hard_negatives(non_empty_df, empty_df).isEmpty()
    )


def test_rejects_inverted_score_window():
    with pytest.raises(ValueError, match="window"):
        MiningConfig(lowest_percent=90, highest_percent=80)
