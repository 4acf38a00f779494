"""A keyed log behaves like a dict and, between compactions, writes only the changed keys."""

import random
from collections import Counter

import pytest

from shiftledger.sources import JobRun
from shiftledger.streaming import logs
from shiftledger.streaming.logs import KeyedLog, read_latest
from shiftledger.streaming.summaries import stream_order_replica
from tests.support.exports import add_file, read_rows
from tests.support.frames import to_multiset

SCHEMA = "id bigint, value bigint"


@pytest.fixture
def log(spark, export, output):
    return KeyedLog(
        JobRun.standing(spark, "keyed", export(), output),
        "state",
        SCHEMA,
        "id",
        "first",
    )


def test_upsert_replaces_all_rows_per_key_across_compactions(
    spark, log, output, monkeypatch
):
    monkeypatch.setattr(logs, "FOLD_EVERY", 3)
    rng, expected = random.Random(0), {}
    for batch_id, n_keys in enumerate((4, 3, 0, 2, 5, 1, 0)):
        keys = rng.sample(range(-3, 6), n_keys)
        updates = {key: [(key, rng.randrange(99))] * rng.randint(1, 3) for key in keys}
        log.upsert(batch_id, spark.createDataFrame(sum(updates.values(), []), SCHEMA))
        expected |= updates
        assert to_multiset(read_latest(spark, output / "state")) == Counter(
            sum(expected.values(), [])
        )
        written_keys = {
            row["id"] for row in read_rows(output / f"state/first/batch={batch_id}")
        }
        assert written_keys == set(updates if batch_id % 3 else expected)


def test_replayed_batch_reads_prior_state_and_is_idempotent(spark, log):
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        log.upsert(batch_id, spark.createDataFrame([(1, value), (2, value)], SCHEMA))
    assert to_multiset(log.latest(before=1, of=spark.range(2))) == {(1, 1): 1}
    assert to_multiset(log.latest()) == {(1, 2): 1, (2, 2): 1}


def test_replica_appends_only_orders_changed_in_batch(spark, export, output):
    def make_log_entry(log_id, order_id):
        metadata = {
            "schema_name": "ops",
            "table_name": "Order",
            "key_value": f"OrderId={order_id}",
        }
        return metadata | {
            "change_log_id": log_id,
            "new_data": f'{{"OrderId":{order_id}}}',
        }

    source = export(change_log=[make_log_entry(1, 1), make_log_entry(2, 7)])
    stream_order_replica(spark, source, output)
    add_file(source, "change_log", [make_log_entry(3, 7)])
    replica_df = stream_order_replica(spark, source, output)
    assert to_multiset(replica_df, "last_change_id", "entries") == {
        (1, 1): 1,
        (3, 2): 1,
    }
    (second_batch_dir,) = output.glob("replica/*/batch=1")
    assert [row["key_value"] for row in read_rows(second_batch_dir)] == ["OrderId=7"]
