"""Mine hard negatives: top-scoring rows with other labels that score just below an anchor's positive.

An anchor's positives define overlapping score windows. Their upper bounds partition the scores into
disjoint slots, so a row falls into one slot regardless of how many windows contain it. Each task
keeps only the top k rows per slot, and a window's negatives come from merging its slot with lower ones.

The cross join of anchors and rows is computed in tiles of bounded size, which avoids broadcasting
and does not use the label as a shuffle key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
)

from shiftledger.llm.batches import ColumnBatch, apply_in_groups, run_start_mask
from shiftledger.llm.corpus import materialize
from shiftledger.llm.vectors import as_matrix

BLOCK_ROWS = 32_768

# Below this squared norm, any inner product fits in a bigint, even when doubled.
_MAX_SQUARED_NORM = 2.0**61
_NO_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 20
_MIN_BLOCK_ROWS = 1024

# Maps (anchors, rows, scores) to the candidates' (anchor indices, row indices, slots).
_Selector = Callable[
    [pa.Table, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, and the negative score window as percentages of a positive's score.

    Components are multiplied by `scale` and rounded down, so that all scores are exact integers.
    """

    n_positives: int = 5
    n_negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError(
                "The numbers of positives and negatives and the scale start at 1."
            )
        if not 0 <= self.lowest_percent <= self.highest_percent <= 200:
            raise ValueError(
                "The window must be an ascending pair of percentages up to 200."
            )


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Both inputs need `vec_id`, `embedding` and an integer `label`; no other column is read. Rows are
    ranked by descending inner product with the anchor, then by ascending id. Positives are the top
    rows with the anchor's label and a different id. Negatives are the top rows with other labels in
    the positive's score window, which is empty if the positive's score is below zero.

    A row is skipped if its id, label or vector is null, if a component is null or non-finite, or if
    its norm is large enough to overflow the scores. Shorter vectors are zero-padded. Duplicate rows,
    including duplicate anchors, are counted separately. Empty input returns no rows.
    """
    anchors = _prepare_vectors(anchors, config.scale, "anchor")
    tiling = _Tiling.of(
        anchors,
        _prepare_vectors(vectors, config.scale, "row"),
        config.scale,
        block_rows,
    )
    positive_selector = partial(_select_positives, count=config.n_positives)
    decimal_score = col("score").cast("decimal(19,0)")
    positives = materialize(
        tiling.best_per_slot(anchors, positive_selector, config.n_positives).select(
            "anchor",
            "anchor_id",
            (col("place") - 1).alias("slot"),
            col("vec_id").alias("positive_id"),
            col("score").alias("positive_score"),
            ceil(decimal_score * config.lowest_percent / 100)
            .cast("bigint")
            .alias("lower"),
            floor(decimal_score * config.highest_percent / 100)
            .cast("bigint")
            .alias("upper"),
        )
    ).rows
    score_bounds = positives.groupBy("anchor").agg(
        *(
            sort_array(collect_list(bound), asc=False).alias(bound)
            for bound in ("lower", "upper")
        )
    )
    candidates = tiling.best_per_slot(
        anchors.join(score_bounds, "anchor"), _select_negatives, config.n_negatives
    )
    return _merge_suffixes(positives, candidates, config.n_negatives)


@dataclass(frozen=True)
class _Tiling:
    """A blocked cross join, where each tile pairs one block of anchors with one block of rows."""

    rows: DataFrame
    n_anchor_blocks: int
    n_row_blocks: int
    width: int
    scale: int

    @classmethod
    def of(
        cls, anchors: DataFrame, rows: DataFrame, scale: int, block_rows: int
    ) -> _Tiling:
        agg_exprs = F.count("*"), coalesce(F.max("width"), lit(0))
        n_anchors, anchor_width = anchors.agg(*agg_exprs).first()
        n_rows, row_width = rows.agg(*agg_exprs).first()
        n_anchor_blocks = max(1, math.ceil(n_anchors / block_rows))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_parallel_blocks = min(
            2 * n_cores // n_anchor_blocks, n_rows // _MIN_BLOCK_ROWS
        )
        n_row_blocks = max(1, math.ceil(n_rows / block_rows), n_parallel_blocks)
        return cls(
            rows, n_anchor_blocks, n_row_blocks, max(anchor_width, row_width), scale
        )

    def best_per_slot(
        self, anchors: DataFrame, select: _Selector, count: int
    ) -> DataFrame:
        """Return the top `count` candidates per `anchor` and `slot`, with their 1-based rank in `place`."""
        stride = self.n_row_blocks
        n_tiles = self.n_anchor_blocks * self.n_row_blocks
        anchor_offset = f"pmod(xxhash64(anchor), {self.n_anchor_blocks}) * {stride}"
        row_block = f"pmod(xxhash64(row), {stride})"
        anchor_tiles = f"{anchor_offset}, {anchor_offset} + {stride - 1}"
        row_tiles = f"{row_block}, {n_tiles - 1}, {stride}"
        sides = (
            anchors.selectExpr("*", f"explode(sequence({anchor_tiles})) AS tile"),
            self.rows.selectExpr("*", f"explode(sequence({row_tiles})) AS tile"),
        )
        # Scoring is CPU-heavy relative to input size, so AQE must not coalesce these partitions.
        candidates = apply_in_groups(
            [side.drop("row", "width").repartition(n_tiles, "tile") for side in sides],
            ["tile"],
            partial(
                _score_tile,
                select=select,
                count=count,
                width=self.width,
                scale=self.scale,
            ),
            "anchor bigint, anchor_id bigint, slot bigint, score bigint, vec_id bigint",
        )
        rank_window = Window.partitionBy("anchor", "slot").orderBy(
            desc("score"), "vec_id"
        )
        ranked = candidates.withColumn("place", row_number().over(rank_window))
        return ranked.filter(f"place <= {count}")


def _prepare_vectors(vectors: DataFrame, scale: int, id_column: str) -> DataFrame:
    """Materialize the valid rows with a surrogate id, which spreads duplicates across blocks."""
    vector = vectors["embedding"]
    # A null or NaN component propagates to the norm, so the filter below drops the row.
    squared_norm = aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + (F.abs(x.cast("double")) * scale + 1) ** 2,
    )
    valid_rows = vectors.filter(squared_norm < _MAX_SQUARED_NORM).select(
        vectors["vec_id"].cast("bigint").alias("vec_id"),
        vectors["label"].cast("bigint").alias("label"),
        vector.alias("embedding"),
        size(vector).alias("width"),
    )
    return materialize(
        valid_rows.dropna().withColumn(id_column, monotonically_increasing_id())
    ).rows


def _score_tile(
    anchors: pa.Table,
    rows: pa.Table,
    select: _Selector,
    count: int,
    width: int,
    scale: int,
) -> ColumnBatch:
    """Score a block of anchors against a block of rows and keep the top `count` per anchor and slot."""
    rows = rows.sort_by("vec_id")
    anchor_matrix, row_matrix = (
        np.floor(scale * as_matrix(side["embedding"], width))
        for side in (anchors, rows)
    )
    # Matrix multiplication is much faster in float64, and exact as long as no sum can exceed 2**53.
    if (
        width * np.abs(anchor_matrix).max(initial=0) * np.abs(row_matrix).max(initial=0)
        >= 2**53
    ):
        anchor_matrix = anchor_matrix.astype(np.int64)
        row_matrix = row_matrix.astype(np.int64)
    results = [np.zeros((4, 0), np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(rows)))
    for start in range(0, len(anchors) if len(rows) else 0, batch_size):
        scores = (anchor_matrix[start : start + batch_size] @ row_matrix.T).astype(
            np.int64
        )
        anchor_idx, row_idx, slot = select(
            anchors[start : start + batch_size], rows, scores
        )
        score = scores[anchor_idx, row_idx]
        order = np.lexsort((row_idx, -score, slot, anchor_idx))
        positions = np.arange(len(order))
        slot_starts = np.maximum.accumulate(
            positions * run_start_mask(anchor_idx[order], slot[order])
        )
        top_k = order[positions - slot_starts < count]
        results.append(
            np.stack(
                [anchor_idx[top_k] + start, slot[top_k], score[top_k], row_idx[top_k]]
            )
        )
    anchor_idx, slot, score, row_idx = np.hstack(results)
    return {
        "anchor": anchors["anchor"].take(anchor_idx),
        "anchor_id": anchors["vec_id"].take(anchor_idx),
        "slot": slot,
        "score": score,
        "vec_id": rows["vec_id"].take(row_idx),
    }


def _select_positives(
    anchors: pa.Table, rows: pa.Table, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the top `count` rows, plus ties, with the anchor's label and a different id. All use slot 0."""
    is_eligible = _equality_matrix(anchors, rows, "label") & ~_equality_matrix(
        anchors, rows, "vec_id"
    )
    kth = max(len(rows) - count, 0)
    thresholds = np.partition(np.where(is_eligible, scores, _NO_SCORE), kth, axis=1)[
        :, kth, None
    ]
    anchor_idx, row_idx = np.nonzero(is_eligible & (scores >= thresholds))
    return anchor_idx, row_idx, np.zeros_like(row_idx)


def _select_negatives(
    anchors: pa.Table, rows: pa.Table, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select rows with other labels in any window, each in the slot of the smallest upper bound >= its score.

    That window also has the smallest lower bound of those whose upper bound covers the score, so it
    is the only one that needs checking.
    """
    lower = _pad_to_matrix(anchors["lower"], -1 - _NO_SCORE)
    upper = _pad_to_matrix(anchors["upper"], _NO_SCORE)
    in_range = (scores >= lower.min(axis=1, keepdims=True)) & (scores <= upper[:, :1])
    anchor_idx, row_idx = np.nonzero(
        in_range & ~_equality_matrix(anchors, rows, "label")
    )
    score = scores[anchor_idx, row_idx]
    slot = sum(bound[anchor_idx] >= score for bound in upper.T) - 1
    in_window = score >= lower[anchor_idx, slot]
    return anchor_idx[in_window], row_idx[in_window], slot[in_window]


def _merge_suffixes(
    positives: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Select each window's top `count` negatives from its own slot and the lower-scoring slots.

    Slots are disjoint and in descending score order, so sorting by `slot` and `place` merges them.
    Truncating a slot is safe: any window containing a dropped row takes its `count` better rows first.
    """
    entry = struct("slot", "place", "score", "vec_id")
    merged = candidates.groupBy("anchor").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    suffix_expr = (
        "filter(entries, entry -> entry.slot >= slot AND entry.score >= lower)"
    )
    return (
        positives.join(merged, "anchor")
        .selectExpr(
            "*", f"posexplode(slice({suffix_expr}, 1, {count})) AS (earlier, negative)"
        )
        .selectExpr(
            "anchor_id",
            "positive_id",
            "earlier + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        )
    )


def _equality_matrix(anchors: pa.Table, rows: pa.Table, column: str) -> np.ndarray:
    return anchors[column].to_numpy()[:, None] == rows[column].to_numpy()


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
