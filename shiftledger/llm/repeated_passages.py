"""Passage-level deduplication of a corpus by hashing lines, sentences and word n-grams."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from shiftledger.llm.batches import (
    ColumnBatch,
    rows_to_columns,
    rebatch_by_text_size,
    map_partitions,
    map_text_batches,
)
from shiftledger.llm.corpus import (
    DOCUMENT_KEY,
    with_shuffle_cleanup,
    join_on_document_key,
    select_keyed_texts,
    materialize,
    select_texts,
)
from shiftledger.llm.word_runs import WordSpanHasher
from shiftledger.operators.unions import union_all

LINE_BREAK = re.compile(r"\n")
PARAGRAPH_BREAK = re.compile(r"\n\s*\n")
# Unit kinds: the full text between two separators, consecutive sentences, and a word n-gram.
UNIT_KINDS = ("whole", "sentences", "words")
_WHOLE, _SENTENCES, _WORDS = range(len(UNIT_KINDS))
_SENTENCE_BREAK = re.compile(r"[.!?]\s+")
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, text_hash bigint, rank double, start int, end int, digest binary"
)
# Keep batches small: word n-grams use many times the memory of the source text.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for segmenting text into units, which are compared ignoring case and whitespace."""

    separator: re.Pattern = LINE_BREAK
    # Shorter units repeat by chance, so they are never removed.
    min_words: int = 15
    # Passages are often pasted into the middle of a line or wrapped across short lines. To detect
    # these, each sentence or line also starts a unit, which is extended until it has `min_words`.
    # If disabled, only whole lines or paragraphs are compared.
    sentences: bool = True
    # With `sentences` enabled, every n-gram of this many words is also a unit, regardless of
    # punctuation. A duplicate passage of at least this length is therefore removed in full.
    run_words: int = 51

    def of(self, text: str) -> Iterator[tuple[int, int, bytes, int]]:
        """The start, end, digest and kind of each unit between breaks. A line includes its break."""
        separators = [
            (0, 0),
            *(match.span() for match in self.separator.finditer(text)),
        ]
        # Track each sentence's character span and the number of words that precede it.
        words = []
        spans = []
        word_offsets = [0]
        whole_lines = set()
        for (_, start), (end, next_start) in pairwise(
            [*separators, (len(text), len(text))]
        ):
            line_offset = len(words)
            boundaries = (
                match.end() for match in _SENTENCE_BREAK.finditer(text, start, end)
            )
            for first, last in pairwise([start, *boundaries, end]):
                words += text[first:last].casefold().split()
                if len(words) > word_offsets[-1]:
                    spans.append((first, last))
                    word_offsets.append(len(words))
            if len(words) - line_offset >= self.min_words:
                whole_lines.add((line_offset, len(words)))
                yield start, next_start, _hash_words(words[line_offset:]), _WHOLE
        if not self.sentences:
            return
        line_starts = {next_start for _, next_start in separators}
        separator_ends = dict(separators)
        for (start, _), offset in zip(spans, word_offsets):
            last = bisect_left(word_offsets, offset + self.min_words)
            if (
                last < len(word_offsets)
                and (offset, word_offsets[last]) not in whole_lines
            ):
                _, end = spans[last - 1]
                end = separator_ends.get(end, end) if start in line_starts else end
                yield start, end, _hash_words(
                    words[offset : word_offsets[last]]
                ), _SENTENCES


def find_repeated_units(
    docs: DataFrame,
    config: SegmentationConfig = SegmentationConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return the document key, `start`, `end` and `kind` of each unit occurrence after the first.

    `kind` is an index into `UNIT_KINDS`. `kept_doc_id` and `kept_start` locate the first occurrence.
    Occurrences are ordered by `rank`, a number such as a crawl time, then by id, text hash and
    position, with nulls last. Rows with the same id and text count as one document with their lowest
    rank. Adjacent word n-grams that repeat together may be returned as a single unit.
    """

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            units = [
                (row, *unit)
                for row, text in enumerate(texts)
                for unit in config.of(text)
            ]
            columns = rows_to_columns(("row", "start", "end", "digest", "kind"), units)
            yield _add_document_columns(
                batch, {**columns, "anchor": [None] * len(units)}
            )
            if config.sentences:
                bundle_columns = WordSpanHasher(texts, config.run_words).bundles()
                yield _add_document_columns(
                    batch,
                    {**bundle_columns, "kind": [_WORDS] * len(bundle_columns["row"])},
                )

    rank_col = coalesce(
        (lit(0) if rank is None else rank).cast("double"), lit(float("inf"))
    )
    ranked_docs = with_shuffle_cleanup(select_keyed_texts(docs, rank_col.alias("rank")))
    occurrences = materialize(
        map_partitions(
            ranked_docs,
            extract_units,
            f"{_OCCURRENCE_SCHEMA}, kind tinyint, anchor bigint",
        )
    ).rows
    subsets = [occurrences.filter("anchor IS NULL")]
    if config.sentences:
        bundles = occurrences.filter("anchor IS NOT NULL")
        ngrams = materialize(
            _find_boundary_runs(ranked_docs, bundles, config.run_words)
        ).rows
        # Set `kind` as a literal so it isn't shuffled with the large number of n-gram rows.
        subsets += [
            df.withColumn("kind", lit(_WORDS).cast("tinyint"))
            for df in (bundles, ngrams)
        ]
    # Materialize each subset separately so their shuffle files needn't be on disk at the same time.
    return union_all(
        materialize(_find_duplicate_occurrences(df)).rows_in(docs.sparkSession)
        for df in subsets
    )


def _find_boundary_runs(
    docs: DataFrame, bundles: DataFrame, ngram_size: int
) -> DataFrame:
    """Return n-grams that may repeat even if their bundle doesn't, such as at passage boundaries.

    Identical n-grams share an anchor, so anchors whose bundles are all identical are skipped.
    Among identical bundles only the earliest is expanded, since the others are removed in full.
    """

    def expand_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            texts, spans = batch["text"].to_pylist(), batch["spans"].flatten()
            row_indices = batch["spans"].value_parent_indices().to_numpy()
            starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
            bundle_texts = [
                texts[row][start:end]
                for row, start, end in zip(row_indices, starts, ends)
            ]
            ngrams = WordSpanHasher(bundle_texts, ngram_size).each()
            yield {
                **{
                    name: batch[name].take(row_indices[ngrams["row"]])
                    for name in DOCUMENT_KEY
                },
                **{
                    name: ngrams[name] + starts[ngrams["row"]]
                    for name in ("start", "end")
                },
                "rank": spans.field("rank").take(ngrams["row"]),
                "digest": ngrams["digest"],
            }

    digests_differ = expr("min(xxhash64(digest)) < max(xxhash64(digest)) AS differ")
    anchors = materialize(
        bundles.groupBy("anchor").agg(digests_differ).filter("differ").select("anchor")
    )
    spans = (
        bundles.join(anchors.rows, "anchor")
        .groupBy("digest")
        .agg(_earliest_occurrence("end").alias("first"))
        .select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("rank", "start", "end")).alias("spans"))
    )
    docs_with_spans = join_on_document_key(
        select_keyed_texts(docs), materialize(spans).rows, "inner"
    )
    return map_partitions(docs_with_spans, expand_bundles, _OCCURRENCE_SCHEMA)


def _add_document_columns(batch: pa.RecordBatch, columns: ColumnBatch) -> ColumnBatch:
    row_indices = pa.array(columns["row"], pa.int32())
    return {
        **columns,
        **{name: batch[name].take(row_indices) for name in (*DOCUMENT_KEY, "rank")},
    }


def _earliest_occurrence(*extra_columns: str) -> Column:
    is_null_id = isnull("doc_id").alias("lacks_id")
    return F.min(struct("rank", is_null_id, *DOCUMENT_KEY, "start", *extra_columns))


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    groups = occurrences.groupBy("digest").agg(
        _earliest_occurrence().alias("kept"), count("*").alias("count")
    )
    # Duplicates grow in proportion to the corpus, so they are never broadcast. Materializing them
    # lets adaptive query execution split the skewed join partitions of very common units.
    duplicate_groups = materialize(groups.filter("count > 1").drop("count")).rows
    return (
        occurrences.join(duplicate_groups, "digest")
        .filter(
            "NOT (doc_id <=> kept.doc_id AND text_hash = kept.text_hash AND start = kept.start)"
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "start",
            "end",
            "kind",
            "kept.doc_id AS kept_doc_id",
            "kept.start AS kept_start",
        )
    )


def drop_repeated_passages(
    docs: DataFrame,
    config: SegmentationConfig = SegmentationConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units, returning each document's `doc_id`, `text` and `removed` spans.

    Spans are end-exclusive code point offsets into the original text, merged if they overlap or are
    adjacent. `removed_kinds` lists the `UNIT_KINDS` found in each span. Duplicates within a document
    are also removed, so a phrase repeated many times in a row keeps only its first occurrence. Null
    text becomes an empty string.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> ColumnBatch:
        rows = map(_remove_spans, batch["text"].to_pylist(), batch["spans"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            **rows_to_columns(("text", "removed", "removed_kinds"), rows),
        }

    spans = (
        with_shuffle_cleanup(find_repeated_units(docs, config, rank))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(array("start", "end", "kind"))).alias("spans"))
    )
    docs_with_spans = join_on_document_key(
        select_texts(docs), materialize(spans).rows_in(docs.sparkSession), "left"
    )
    removed_schema = "removed array<struct<start: int, end: int>>, removed_kinds array<array<string>>"
    return map_text_batches(
        docs_with_spans,
        deduplicate_batch,
        f"doc_id bigint, text string, {removed_schema}",
    )


def _hash_words(words: list[str]) -> bytes:
    return xxh3_128_digest(" ".join(words).encode())


def _remove_spans(
    text: str, spans: list[list[int]] | None
) -> tuple[str, list[tuple[int, int]], list[list[str]]]:
    merged: list[tuple[int, int]] = []
    kinds: list[set[int]] = []
    for start, end, kind in spans or ():
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
            kinds[-1].add(kind)
        else:
            merged.append((start, end))
            kinds.append({kind})
    gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
    remaining_text = "".join(text[start:end] for (_, start), (end, _) in gaps)
    return (
        remaining_text,
        merged,
        [[UNIT_KINDS[kind] for kind in sorted(span_kinds)] for span_kinds in kinds],
    )
