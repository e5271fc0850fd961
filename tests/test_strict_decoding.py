"""Payloads that only look like one JSON object, and times that only look like instants."""

import pytest
from broker_rows import feed

from eventide import schemas
from eventide.functions.codec import decode_payload, payload_status
from eventide.operators.quality import watermark_coverage

GOOD = '{"order_id": "a", "amount": 1.5, "timestamp": "2026-03-14T10:00:00Z"}'


# Deliberately malformed payloads, made up for the test.
@pytest.mark.parametrize("payload", [GOOD + " tail", GOOD + GOOD, GOOD + "," + GOOD,
                                     GOOD.replace('"', "'"), f"[{GOOD}]", GOOD[:-1]])
def test_not_one_object(spark, payload):
    row = decode_payload(feed(spark, [payload]).drop("timestamp"), schemas.ORDER, keep=("value",)).withColumn(
        "status", payload_status("value", "timestamp")).first()
    assert row.order_id is None and row.timestamp is None and row.status == "malformed"


@pytest.mark.parametrize("time", ["10:00:00", "2026", "2026-03-14", "soon"])
def test_partial_times_are_null(spark, time):
    payload = GOOD.replace("2026-03-14T10:00:00Z", time)
    row = decode_payload(feed(spark, [payload]).drop("timestamp"), schemas.ORDER, keep=("value",)).withColumn(
        "status", payload_status("value", "timestamp")).first()
    assert row.order_id == "a" and row.timestamp is None and row.status == "no_event_time"


def test_coverage_of_an_empty_feed(spark):
    empty = spark.createDataFrame([], "record_time timestamp, timestamp timestamp")
    rows = watermark_coverage({"orders": empty}).collect()
    assert {(r.events, r.on_time, r.share) for r in rows} == {(0, 0, None)}
