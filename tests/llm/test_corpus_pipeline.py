"""Test that each stage's output feeds the next and that the token files contain the mixed corpus."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from shiftledger.llm import queries
from shiftledger.llm.corpus import read_table, materialize
from shiftledger.llm.token_files import read_token_digests
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN = [(i, prose(i), "large" if i % 10 else "small") for i in range(120)]
SPAM = [
    (200 + i, "### ".join(prose(-i).upper().split()), "large") for i in range(1, 20)
]
DUPLICATES = [
    (300, prose(7), "small"),
    (301, prose(7).replace(" ", "\n"), None),
    CLEAN[8],
]
CONTAMINATED = [(400, f"{prose(400)} {BENCHMARK_ITEM}", "large")]


def write_corpus(spark, folder, rows):
    labels = [(doc_id, 1, 0) for doc_id in range(0, 120, 2)]
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    source = write_corpus(
        spark, tmp_path, [*CLEAN, *SPAM, *DUPLICATES, *CONTAMINATED, (500, None, None)]
    )
    docs, ids_by_stage = read_table(spark, source, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, source)).rows
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append([row.doc_id for row in docs.collect()])

    for actual_ids, expected_rows in zip(
        ids_by_stage, (CLEAN + DUPLICATES + CONTAMINATED, CLEAN + CONTAMINATED, CLEAN)
    ):
        assert Counter(actual_ids) == Counter(row[0] for row in expected_rows)
    mixed_ids = ids_by_stage[-1]
    assert (
        set(mixed_ids) < set(range(120))
        and len(set(mixed_ids)) < len(mixed_ids)
        and mixed_ids != sorted(mixed_ids)
    )
    assert sum(doc_id % 10 == 0 for doc_id in mixed_ids) > 0.15 * len(mixed_ids)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == mixed_ids


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_runs_end_to_end(spark, tmp_path, output, rows):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows), str(output)
    )
    result_rows = to_multiset(result)
    assert result_rows == to_multiset(read_token_digests(spark, str(output)))
    assert bool(result_rows) == bool(rows)


@pytest.mark.parametrize("query", [queries.source_mix, queries.quality_verdicts])
def test_mixing_and_quality_plans_have_no_python_udfs(spark, samples, capsys, query):
    query(spark, f"{samples}/sf0.001").explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|RDD", capsys.readouterr().out
    )
