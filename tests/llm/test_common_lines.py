"""Test common-line removal against a brute-force reference, using both index lookup strategies."""

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from shiftledger.llm import queries
from shiftledger.llm.common_lines import drop_common_lines
from shiftledger.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    lower,
    make_edge_case_rows,
    prose,
)


def reference_remove_common_lines(rows):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line].append(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        max_doc_id = max(
            (other_id for other_id in doc_ids if other_id is not None), default=None
        )
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or doc_id == max_doc_id

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * perfect_hash.bits.nbytes < 3.6 * n_keys + 512
    assert (perfect_hash.slots(keys + np.uint64(1)) < n_keys).all()


def test_drop_common_lines_matches_brute_force(either_plan):
    shared_lines = [prose(f"shared {i}", 12) for i in range(12)]
    rows = [
        (i, "\n".join([prose(i, 10), *shared_lines[i % 12 :], "é" * 39, ""]))
        for i in range(40)
    ]
    rows += [
        (50 + i, f"{' ' * i}{'Aa'[i % 2] * 20}{'é' * 20}\r\nshort") for i in range(5)
    ]
    rows += [(60 + i, f"{prose('four', 12)}\n{prose('four', 12)}") for i in range(4)]
    rows += [(None, prose("nobody's", 12))] * 5 + [
        (None, shared_lines[0]),
        *make_edge_case_rows(),
    ]
    result = drop_common_lines(create_documents_df(either_plan, rows), shard_lines=2)
    assert to_multiset(result) == Counter(reference_remove_common_lines(rows))


def test_handles_empty_input_and_no_common_lines(either_plan):
    for rows in ([], [(1, prose(1)), (2, None)]):
        assert to_multiset(
            drop_common_lines(create_documents_df(either_plan, rows))
        ) == Counter(reference_remove_common_lines(rows))


def test_query_matches_reference_sql(spark, samples):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{samples}/sf0.01/documents.parquet'"
    )
    expected = Counter(
        connection.execute(queries.get_reference_sql("common_lines")).fetchall()
    )
    assert to_multiset(queries.common_lines(spark, f"{samples}/sf0.01")) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)
