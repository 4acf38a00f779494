"""Measure how much each term discloses about each entity, based on document co-occurrence.

The metric follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). An entity c has information content -log p(c), of which a term t reveals the
pointwise mutual information log(p(c, t) / (p(c) p(t))). The fraction revealed is the term's
disclosure, which is 1 if the term occurs only in documents that mention the entity. Probabilities
are estimated over distinct texts.

Entities that occur in the same set of texts have identical scores and form one equivalence class, as
do terms. Only classes are paired, so a long contact list does not cross join every address with
every name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    nanvl,
    struct,
    try_divide,
    xxhash64,
)

from shiftledger.llm.corpus import materialize
from shiftledger.operators.skew import join_aggregate, get_shuffle_partitions

# Approximate number of a text's entity classes that one task pairs with its terms.
TILE_CLASSES = 64

_CLASS_COLUMNS = ["entity_class", "term_class"]


@dataclass(frozen=True)
class DisclosureTables:
    """Materialized tables keyed by `text_hash`, plus the `disclosure` of each qualifying class pair.

    `mentions` maps each `entity` to its `entity_class`, `held` maps each `term` to its `term_class`,
    and `pairs` lists the co-occurring classes. A term is safe in a text if its document frequency
    exceeds that text's `max_n_term`.
    """

    mentions: DataFrame
    held: DataFrame
    pairs: DataFrame
    measured: DataFrame

    def by_entity_and_term(self) -> DataFrame:
        """Return the `disclosure` per `entity` and `term`. This expands every class into its members."""
        entities = self.mentions.select("entity", "entity_class").distinct()
        terms = self.held.select("term", "term_class").distinct()
        expanded = self.measured.join(entities, "entity_class").join(
            terms, "term_class"
        )
        return expanded.select("entity", "term", "disclosure")

    def worst_per_text(self) -> DataFrame:
        """Return the `held` terms with their maximum `disclosure` over the entities in the same text."""
        max_disclosures = (
            self.pairs.join(materialize(self.measured).lookup, _CLASS_COLUMNS)
            .groupBy("text_hash", "term_class")
            .agg(F.max("disclosure").alias("disclosure"))
        )
        return join_aggregate(
            self.held, max_disclosures, ["text_hash", "term_class"], "inner"
        )


def measure_disclosures(
    contexts: DataFrame,
    terms: DataFrame,
    n_texts: int,
    min_texts: int,
    threshold: float,
) -> DisclosureTables:
    """Compute disclosure for pairs that co-occur in at least `min_texts` texts and reach `threshold`.

    `contexts` has the `entities` and `terms` of each distinct text with a mention. `terms` has the
    document frequency, `n_term`, of each `term` that occurs in multiple texts. A pair cannot occur in
    more texts than its entity does, so rare entities, and terms in more than
    n_entity * exp((1 - threshold) * information) texts, are pruned before any pairs are generated.
    """
    text_entities = contexts.select("text_hash", explode("entities").alias("entity"))
    information = log(n_texts / col("n_entity"))
    # Add a margin to the upper bound so that floating-point error never prunes a valid pair.
    max_n_term = col("n_entity") * F.pow(exp(information), 1 - threshold) + 1
    entity_stats = (
        text_entities.groupBy("entity")
        .agg(count("*").alias("n_entity"), _text_set_digest().alias("entity_class"))
        .filter(col("n_entity") >= min_texts)
        .withColumns(
            {
                "information": information,
                "max_n_term": nanvl(max_n_term, col("n_entity")),
            }
        )
    )
    mentions = materialize(
        join_aggregate(text_entities, entity_stats, ["entity"], "inner")
    ).rows
    candidate_terms = _assign_term_classes(contexts, terms, mentions, min_texts)
    pairs = materialize(_cooccurring_class_pairs(mentions, candidate_terms)).rows
    pair_counts = pairs.groupBy(*_CLASS_COLUMNS, "information", "n_term").agg(
        count("*").alias("n_both")
    )
    # A term adjacent to an identifier is part of a longer word elsewhere, so `n_term` can undercount.
    p_entity_given_term = col("n_both") / greatest("n_term", "n_both")
    disclosure = coalesce(
        1 + try_divide(log(p_entity_given_term), col("information")), lit(0.0)
    )
    disclosing_pairs = pair_counts.filter(
        (col("n_both") >= min_texts) & (disclosure >= threshold)
    )
    scores = disclosing_pairs.select(*_CLASS_COLUMNS, disclosure.alias("disclosure"))
    return DisclosureTables(mentions, candidate_terms, pairs, scores)


def _assign_term_classes(
    contexts: DataFrame, terms: DataFrame, mentions: DataFrame, min_texts: int
) -> DataFrame:
    """Assign a `term_class` to terms rare enough to disclose an entity in at least `min_texts` texts."""
    frequency_limits = mentions.groupBy("text_hash").agg(
        F.max("max_n_term").alias("max_n_term")
    )
    text_terms = contexts.join(frequency_limits, "text_hash").select(
        "text_hash", "max_n_term", explode("terms").alias("term")
    )
    with_frequencies = text_terms.join(terms, "term", "left").fillna(1, ["n_term"])
    rare_terms = materialize(with_frequencies.filter("n_term <= max_n_term")).rows
    term_classes = (
        rare_terms.groupBy("term")
        .agg(count("*").alias("n_held"), _text_set_digest("n_term").alias("term_class"))
        .filter(col("n_held") >= min_texts)
    )
    return materialize(
        join_aggregate(rare_terms, term_classes.drop("n_held"), ["term"], "inner")
    ).rows


def _cooccurring_class_pairs(
    mentions: DataFrame, candidate_terms: DataFrame
) -> DataFrame:
    """Pair the entity and term classes in each text, salting texts with many classes across tasks."""
    entities = mentions.select(
        "text_hash", "entity_class", "information", "max_n_term"
    ).distinct()
    terms = candidate_terms.select("text_hash", "term_class", "n_term").distinct()
    tile_counts = entities.groupBy("text_hash").agg(
        ceil(count("*") / TILE_CLASSES).alias("tile")
    )
    salt_expr = "pmod(xxhash64(entity_class), tile)"
    replicate_expr = "explode(sequence(0, tile - 1))"
    # A few rows can produce a very large number of pairs, so AQE must not coalesce these partitions.
    salted_entities, replicated_terms = (
        df.join(tile_counts, "text_hash")
        .withColumn("tile", expr(tile_expr))
        .repartition(get_shuffle_partitions(df.sparkSession), "text_hash", "tile")
        for df, tile_expr in ((entities, salt_expr), (terms, replicate_expr))
    )
    return (
        salted_entities.join(replicated_terms, ["text_hash", "tile"])
        .filter("n_term <= max_n_term")
        .drop("tile")
    )


def _text_set_digest(*also: str) -> Column:
    """Aggregate a group's `text_hash` values and `also` columns into an order-independent 128-bit hash."""
    halves = (
        bit_xor(xxhash64(lit(half), "text_hash", *also)).alias(half) for half in "ab"
    )
    return struct(*halves)
