"""Test queries with production settings against brute-force references on a full sample corpus."""

import math
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from shiftledger.llm import queries
from tests.llm.corpora import to_multiset
from tests.llm.test_mixing import reference_poisson_quantile
from tests.llm.test_near_duplicates import cluster_within_radius, reference_simhash


@pytest.fixture(scope="module")
def source(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="module")
def docs(source):
    return pq.read_table(f"{source}/documents.parquet").sort_by("doc_id").to_pylist()


def test_token_ids(spark, source, docs):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path()))
    encoded = [
        [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc in docs
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    assert to_multiset(queries.token_ids(spark, source)) == Counter(
        (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, offset in zip(docs, encoded, offsets)
    )


def test_near_duplicates(spark, source, docs):
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    clusters = cluster_within_radius(list(fingerprints.values()), 4)
    component_ids = {
        clusters[simhash]: doc_id for doc_id, simhash in reversed(fingerprints.items())
    }
    assert to_multiset(queries.near_duplicates(spark, source)) == Counter(
        (doc_id, f"{simhash % 2**64:016x}", component_ids[clusters[simhash]])
        for doc_id, simhash in fingerprints.items()
    )


def test_source_mix(spark, source, docs):
    source_sizes, expected = Counter(), Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc["n_chars"]
    for doc in docs:
        rate = (
            source_sizes.total()
            / sum(map(math.sqrt, source_sizes.values()))
            / source_sizes[doc["source"]] ** 0.5
        )
        doc_hash = 42
        for part in (
            bytes(4),
            doc["doc_id"].to_bytes(8, "little"),
            doc["text"].encode(),
        ):
            doc_hash = xxh64_intdigest(part, doc_hash)
        n_copies = reference_poisson_quantile(((doc_hash >> 12) + 0.5) / 2**52, rate)
        expected.update((doc["doc_id"], copy) for copy in range(n_copies))
    assert to_multiset(queries.source_mix(spark, source), "doc_id", "copy") == expected


def reference_text_units(text):
    """Yield (kind, start, end) word spans for long lines, sentence groups and 51-word windows."""

    def get_boundaries(segments):
        return sorted(
            {*accumulate((len(segment.split()) for segment in segments), initial=0)}
        )

    line_bounds = get_boundaries(text.split("\n"))
    sentence_bounds = get_boundaries(re.split(r"\n|(?<=[.!?])\s", text))
    units = {
        (start, end)
        for start, end in zip(line_bounds, line_bounds[1:])
        if end - start >= 15
    }
    for start in sentence_bounds:
        units.update([(start, end) for end in sentence_bounds if end >= start + 15][:1])
    yield from (("between breaks", *unit) for unit in sorted(units))
    yield from (("run", start, start + 51) for start in range(line_bounds[-1] - 50))


def test_repeated_passages(spark, source, docs):
    seen, expected = set(), {}
    for doc in docs:
        words, removed_positions = doc["text"].casefold().split(), set()
        for kind, start, end in reference_text_units(doc["text"]):
            unit = kind, *words[start:end]
            removed_positions.update(range(start, end) if unit in seen else ())
            seen.add(unit)
        expected[doc["doc_id"]] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    cleaned = queries.repeated_passages(spark, source).collect()
    assert {row.doc_id: row.text.casefold().split() for row in cleaned} == expected
    assert any(row.n_removed_spans for row in cleaned)
