"""Redaction of personal data (PII) and of correlated terms that could allow re-identification."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh3_128_digest

from shiftledger.llm.batches import ColumnBatch, rows_to_columns, map_text_batches
from shiftledger.llm.corpus import (
    deduplicate_texts,
    join_on_text_hash,
    select_keyed_texts,
    materialize,
)
from shiftledger.llm.disclosure import DisclosureTables, measure_disclosures
from shiftledger.llm.identifiers import Span, normalize_entity, find_identifiers
from shiftledger.operators.skew import join_aggregate

# Maximum length of the prefix kept when a term is generalised.
MAX_STEM_LENGTH = 4

_TERM_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected terms and disclosure risk thresholds for redaction. Terms are lowercase words."""

    # Terms to mask in the same way as identifiers, such as names or diagnoses.
    protected_terms: Collection[str] = frozenset()
    # Generalisation hierarchy mapping each term to its parent, such as a village to its county.
    broader: Mapping[str, str] = field(default_factory=dict)
    generalise_from: float = 0.8
    remove_from: float = 0.95
    # Term-entity co-occurrence in fewer distinct texts than this is treated as coincidental.
    min_documents: int = 2


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return each document's `doc_id`, sanitised `text`, and the changed `spans` of the original.

    Identifiers and protected terms are replaced by their kind in brackets. A term that discloses an
    entity is either `removed` or `generalised` throughout each document that mentions the entity.
    Generalisation uses the nearest safe broader term in the policy, falling back to a prefix that is
    safe according to corpus frequencies (such as elm*), then to [term] or [number].

    Documents with no entity mentions are unchanged, and null text becomes an empty string. Spans are
    ordered by kind, then start, and spans of different kinds may overlap. Duplicate texts and rows
    are all sanitised, but each distinct text counts only once in the disclosure statistics.
    """

    def sanitise_batch(batch: pa.RecordBatch) -> ColumnBatch:
        pairs = zip(batch["text"].to_pylist(), batch["risks"].to_pylist())
        rows = (
            _sanitise_text(text, dict(risks or ()), policy) for text, risks in pairs
        )
        return {"doc_id": batch["doc_id"], **rows_to_columns(("text", "spans"), rows)}

    disclosures, term_counts = compute_corpus_disclosures(docs, policy)
    risks = _add_stems(
        materialize(disclosures.worst_per_text()).rows, term_counts, policy
    )
    risk_map = expr(
        "map_from_entries(collect_list(struct(term, struct(disclosure, stem))))"
    )
    risks_per_text = materialize(
        risks.groupBy("text_hash").agg(risk_map.alias("risks"))
    )
    docs_with_risks = join_on_text_hash(
        select_keyed_texts(docs), risks_per_text, "left"
    )
    spans_schema = "spans array<struct<kind: string, start: int, end: int>>"
    return map_text_batches(
        docs_with_risks, sanitise_batch, f"doc_id bigint, text string, {spans_schema}"
    )


def extract_mention_contexts(
    distinct_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the hashed `entities` and all other `terms` of each distinct text that has mentions."""

    def extract_contexts(batch: pa.RecordBatch) -> ColumnBatch:
        rows = []
        for doc in batch.to_pylist():
            mentions, terms = _read(doc["text"], policy)
            if entity_names := {
                normalize_entity(doc["text"], mention) for mention in mentions
            }:
                entity_hashes = sorted(
                    xxh3_128_digest(name.encode()) for name in entity_names
                )
                rows.append(
                    (
                        doc["text_hash"],
                        entity_hashes,
                        sorted({t[0].lower() for t in terms}),
                    )
                )
        return rows_to_columns(("text_hash", "entities", "terms"), rows)

    schema = "text_hash bigint, entities array<binary>, terms array<string>"
    return map_text_batches(distinct_texts, extract_contexts, schema)


def compute_corpus_disclosures(
    docs: DataFrame, policy: RedactionPolicy
) -> tuple[DisclosureTables, DataFrame]:
    """Return the disclosures that meet the policy's thresholds, and term document frequencies.

    The frequencies give `n_term` for each `term` that occurs in more than one distinct text.
    """
    distinct_texts = deduplicate_texts(docs)
    term_counts = materialize(
        map_text_batches(
            distinct_texts.select("text"),
            _count_terms,
            "term string, n_documents bigint",
        )
        .groupBy("term")
        .agg(F.sum("n_documents").alias("n_term"))
        .filter("n_term > 1 OR term IS NULL")
    ).rows
    n_texts = term_counts.filter("term IS NULL").agg(F.sum("n_term")).first()[0] or 0
    contexts = materialize(extract_mention_contexts(distinct_texts, policy)).rows
    thresholds = policy.min_documents, policy.generalise_from
    return measure_disclosures(contexts, term_counts, n_texts, *thresholds), term_counts


def _add_stems(
    risks: DataFrame, term_counts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Add `stem`: the longest prefix of each term that is too common to disclose an entity.

    A prefix's document frequency is bounded below by that of the most frequent term starting with it.
    """
    prefixes = expr(
        f"explode(transform(sequence(1, least(length(term), {MAX_STEM_LENGTH})), n -> left(term, n)))"
    )
    to_generalise = risks.filter(col("disclosure") < policy.remove_from)
    (frequency_cutoff,) = to_generalise.agg(F.min("max_n_term")).first()
    frequent_terms = term_counts.filter(col("n_term") > frequency_cutoff).withColumn(
        "stem", prefixes
    )
    prefix_counts = frequent_terms.groupBy("stem").agg(F.max("n_term").alias("n_stem"))
    stems = (
        join_aggregate(
            to_generalise.withColumn("stem", prefixes), prefix_counts, ["stem"], "inner"
        )
        .filter("n_stem > max_n_term AND stem != term")
        .groupBy("text_hash", "term")
        .agg(F.max("stem").alias("stem"))
    )
    return risks.join(stems, ["text_hash", "term"], "left")


def _count_terms(batch: pa.RecordBatch) -> ColumnBatch:
    """Count the texts containing each term. The null-term row holds the total number of texts."""
    counts: Counter[str | None] = Counter({None: len(batch)})
    for text in batch["text"].to_pylist():
        counts.update(set(map(str.lower, _TERM_PATTERN.findall(text))))
    return {"term": list(counts), "n_documents": list(counts.values())}


def _read(text: str, policy: RedactionPolicy) -> tuple[list[Span], list[re.Match]]:
    """Extract entity mentions and the terms outside them. Terms may be skipped if there are none."""
    mentions = find_identifiers(text)
    if not mentions and not policy.protected_terms:
        return [], []
    terms, position = [], 0
    for _, start, end in [
        *sorted(mentions, key=_span_sort_key),
        Span("", len(text), len(text)),
    ]:
        for match in _TERM_PATTERN.finditer(text, position, start):
            if match[0].lower() in policy.protected_terms:
                mentions.append(Span("protected", *match.span()))
            else:
                terms.append(match)
        position = max(position, end)
    return mentions, terms


def _sanitise_text(
    text: str, risks: Mapping[str, dict], policy: RedactionPolicy
) -> tuple[str, list[Span]]:
    mentions, terms = _read(text, policy)
    generalised, removed = {}, {}
    for match in terms if risks else ():
        term = match[0].lower()
        if term in risks and risks[term]["disclosure"] >= policy.remove_from:
            removed[Span("removed", *match.span())] = ""
        elif term in risks:
            generalised[Span("generalised", *match.span())] = _generalise(
                term, risks, policy
            )
    replacements = {
        **{span: f"[{span.kind}]" for span in mentions},
        **generalised,
        **removed,
    }
    parts, position = [], 0
    for span in sorted(replacements, key=_span_sort_key):
        if span.end > position:
            parts += [text[position : span.start], replacements[span]]
            position = span.end
    return "".join([*parts, text[position:]]), list(replacements)


def _generalise(term: str, risks: Mapping[str, dict], policy: RedactionPolicy) -> str:
    visited = [term]
    while (
        parent_term := policy.broader.get(visited[-1])
    ) and parent_term not in visited:
        if parent_term not in risks and parent_term not in policy.protected_terms:
            return parent_term
        visited.append(parent_term)
    if stem := risks[term]["stem"]:
        return f"{stem}*"
    return "[number]" if term.isdigit() else "[term]"


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, -span.end
