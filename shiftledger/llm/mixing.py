"""Mixing sources to target weights by Poisson replication, in built-in functions only.

A source's rate is how often its average document must appear for the source to reach its share.
Each document is repeated a Poisson number of times with that mean. The draw is a hash of the
document, so a repeated task or another partitioning gives the same mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftledger.llm.corpus import let, materialize, text_or_empty
from shiftledger.operators.skew import get_shuffle_partitions

# Beyond this rate, the copies of one document are made by several tasks.
COPIES_PER_TASK = 64

_MANTISSA_BITS = 52


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per source: its `mass`, its `target_share` of the mix and the `rate` that leads there.

    The mass is the sum of `size`, by default the number of documents; null and negative sizes count
    as 0. Shares follow `weights`, where an unlisted source gets none. Without weights they follow
    mass to the power `exponent`, so that 1 keeps the proportions and 0 makes them equal. The mix has
    `epochs` times the mass of the corpus. Null is a source like any other. A wanted source without
    mass can't take a share, and gets the rate `epochs`.
    """
    if not all(
        0 <= value < float("inf")
        for value in (exponent, epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights, exponent and epochs must be finite and not negative."
        )
    amount = lit(1) if size is None else greatest(size.cast("bigint"), lit(0))
    masses = materialize(docs.groupBy("source").agg(F.sum(amount).alias("mass"))).rows
    has_mass = col("mass") > 0
    wanted = (
        F.pow("mass", exponent) if weights is None else _lookup_source_weight(weights)
    )
    weighted = masses.withColumn("weight", when(has_mass, wanted).otherwise(0.0))
    # Decimals add up alike in any order.
    total_weight = F.sum(col("weight").cast("decimal(38,15)")).cast("double")
    all_mass, all_weight = weighted.agg(F.sum("mass"), total_weight).first()
    share = col("weight") / (all_weight or 1.0)
    rate = (
        when(has_mass, share * epochs * float(all_mass or 0) / col("mass"))
        .when(lit(weights is None) | (wanted > 0), float(epochs))
        .otherwise(0.0)
    )
    return weighted.select(
        "source", "mass", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat documents by the rates of their sources, and shuffle all copies.

    Gives `document`, a struct of all input columns, then `copy`, from 0, and `shuffle_key`, by which
    the rows are sorted within and across partitions. A source without a rate is left out. Rows that
    are equal in id and text draw alike, and null ids and texts draw like any other value.
    """
    stored = materialize(rates.select("source", "rate"))
    draw = xxhash64(lit(seed), docs["doc_id"].cast("bigint"), text_or_empty(docs))
    rows = docs.select(struct("*").alias("document"), draw.alias("draw"))
    rated = rows.join(stored.lookup, col("document.source").eqNullSafe(col("source")))
    count = poisson_quantile(_hash_to_uniform(col("draw")), col("rate"))
    stretches = rated.select("document", "draw", inline(_split_into_ranges(count)))
    if not stored.rows.filter(col("rate") > COPIES_PER_TASK).isEmpty():
        stretches = stretches.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first"
        )
    copies = stretches.withColumn("copy", explode(sequence("first", "last")))
    keyed = copies.select(
        "document",
        "copy",
        _hash_to_uniform(xxhash64("draw", "copy")).alias("shuffle_key"),
    )
    # The keys are uniform, so their ranges are known without the sampling pass of a sort.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition = least(
        (col("shuffle_key") * n_partitions).cast("int"), lit(n_partitions - 1)
    )
    return keyed.repartitionById(n_partitions, partition).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """The least k at which the Poisson distribution function exceeds `uniform`.

    The terms are built as logarithms, since exp(-mean) underflows for large means. They end where
    the rest of the distribution is below the resolution of a double.
    """

    def step(state: Column, k: Column) -> Column:
        below = state["below"] + exp(state["log_term"])
        return struct(
            (state["log_term"] + log(mean / k)).alias("log_term"),
            below.alias("below"),
            when(below <= uniform, k).otherwise(state["count"]).alias("count"),
        )

    start = struct(
        (-mean).alias("log_term"),
        lit(0.0).alias("below"),
        lit(0).cast("bigint").alias("count"),
    )
    candidates = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 20))
    return when(mean > 0, aggregate(candidates, start, step)["count"]).otherwise(0)


def _split_into_ranges(count: Column) -> Column:
    """The numbers from 0 to below `count`, as pairs `first`, `last` of bounded length."""

    def cut(n: Column) -> Column:
        firsts = F.filter(
            sequence(lit(0), n, lit(COPIES_PER_TASK)), lambda first: first < n
        )
        return transform(
            firsts,
            lambda first: struct(
                first.alias("first"),
                (least(first + COPIES_PER_TASK, n) - 1).alias("last"),
            ),
        )

    return let(count, cut)


def _hash_to_uniform(hashed: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) + 0.5) / float(
        2**_MANTISSA_BITS
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    choices = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*choices, lit(0.0))
