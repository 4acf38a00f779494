"""Tests that tables that grow with data volume are not broadcast through the driver."""

import random

import pytest

from shiftledger.plans.feed.application import apply_request_feed
from shiftledger.sources import Database
from tests.support.exports import add_file
from tests.support.scans import get_executed_plan, stored_frames
from tests.support.stops import stopped_before

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("chosen", [None, "20m", "-1"])
def test_feed_does_not_broadcast_table_with_underestimated_size(spark, export, chosen):
    session = spark.newSession()
    source = export(write_request=[{}])
    if chosen:
        session.conf.set(BROADCAST_SETTING, chosen)
    processed_ids = random.Random(0).sample(range(2**62), 200_000)
    add_file(
        source,
        "request_outcome",
        [{"request_id": request_id} for request_id in processed_ids],
    )
    with stopped_before("steps/calls"), stored_frames(session) as captured_dfs:
        apply_request_feed(session, source)
    assert session.conf.get(BROADCAST_SETTING, None) == chosen
    (requests_df,) = captured_dfs
    assert "LeftAnti" in get_executed_plan(
        requests_df
    ) and "Broadcast" not in get_executed_plan(requests_df)


def test_only_key_range_gaps_are_broadcast(spark, export):
    ids = set(range(-70, 400)) - {-64, -1, 0, 63, 398, *range(128, 192)}
    db = Database.open(
        spark, export(job_order=[{"order_id": order_id} for order_id in ids])
    )
    flagged_df = db.mark_stored(
        spark.range(-200, 500).toDF("order_id"), "job_order", "found"
    )
    assert get_executed_plan(flagged_df).count(") BroadcastExchange") == 1
    assert sorted(flagged_df.collect()) == [
        (order_id, order_id in ids) for order_id in range(-200, 500)
    ]
