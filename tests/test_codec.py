"""Payload decoding, quarantine reasons and canonical encoding."""

import datetime as dt

from broker_rows import feed

from eventide import schemas
from eventide.functions.codec import decode_payload, encode_record
from eventide.operators import events

UTC = dt.timezone.utc

# Payloads below are made up for the tests, including the deliberately broken ones.
GOOD = '{"order_id": "o-1", "user_id": 7, "product_id": 104, "category": "Books", ' \
       '"amount": 20.5, "payment_method": "card", "timestamp": "2024-01-01T15:31:00.250000+05:30"}'


def decode(spark, payloads):
    return {r["offset"]: r for r in events.decode_orders(feed(spark, payloads)).collect()}


def test_typed_fields_and_offsets(spark):
    rows = decode(spark, [
        GOOD,
        '{"order_id": "o-2", "user_id": "42", "amount": 5, "timestamp": "2024-01-01T10:01:00"}',
        '{"order_id": "o-3", "amount": "12.50", "timestamp": 1704103260, "extra": [1, 2]}',
        '{"order_id": "o-4", "amount": "NaN", "timestamp": "soon", "category": " books"}',
        '{"order_id": "o-5", "timestamp": "2024-01-01T10:01:00Z", "category": "B\\u00fccher"}',
        '{"order_id": "o-6", "timestamp": "2024-01-01T03:01:00-07:00", "amount": null}',
    ])
    r = rows[0]
    assert (r.order_id, r.user_id, r.product_id, r.category, r.amount, r.payment_method) == (
        "o-1", "7", "104", "Books", 20.5, "card")
    assert r.timestamp == dt.datetime(2024, 1, 1, 10, 1, 0, 250000)
    assert rows[1].user_id == "42" and rows[1].amount == 5.0
    assert rows[1].timestamp == dt.datetime(2024, 1, 1, 10, 1)
    assert rows[2].amount is None and rows[2].timestamp == dt.datetime(2024, 1, 1, 10, 1)
    assert rows[3].amount is None and rows[3].timestamp is None and rows[3].category == " books"
    assert rows[4].category == "Bücher"
    assert rows[5].timestamp == dt.datetime(2024, 1, 1, 10, 1) and rows[5].amount is None


def test_non_objects_decode_to_nulls(spark):
    rows = decode(spark, ['[{"order_id": "x", "timestamp": 1}]', '{"order_id": "x", "us',
                          "<html>gateway timeout</html>", "", "   ", None, "42"])
    for r in rows.values():
        assert all(r[f.name] is None for f in schemas.ORDER.fields)


def test_quarantine_reasons(spark):
    from eventide.operators.quality import quarantine
    payloads = [GOOD, None, "", "  \t", '{"order_id": "t', "[1]", "plain text",
                '{"order_id": "x"}', '{"order_id": "x", "timestamp": "2026-13-45T99:00:00"}']
    bad = quarantine(events.with_status(feed(spark, payloads), schemas.ORDER)).collect()
    reasons = {r.offset: r.reason for r in bad}
    assert reasons == {1: "no_payload", 2: "no_payload", 3: "no_payload", 4: "malformed",
                       5: "malformed", 6: "malformed", 7: "no_event_time", 8: "no_event_time"}
    payload = {r.offset: r.payload for r in bad}
    assert payload[1] is None and payload[6] == "plain text"


def test_encode_then_decode_is_identity(spark):
    rows = decode(spark, [GOOD, '{"order_id": "o-9", "user_id": null, "category": "Électronique",'
                                ' "amount": 12345678.9, "timestamp": "2026-03-15T20:00:00.000001Z"}'])
    src = events.decode_orders(feed(spark, [GOOD, '{"order_id": "o-9", "user_id": null, '
                                                  '"category": "Électronique", "amount": 12345678.9,'
                                                  ' "timestamp": "2026-03-15T20:00:00.000001Z"}']))
    fields = [f.name for f in schemas.ORDER.fields]
    enc = src.select("offset", encode_record(*fields).alias("value"))
    text = {r.offset: r.value for r in enc.collect()}
    assert '"user_id":null' in text[1] and "Électronique" in text[1]
    assert "2026-03-15T20:00:00.000001Z" in text[1]
    back = decode_payload(enc, schemas.ORDER, keep=("offset",)).collect()
    for r in back:
        assert tuple(r[f] for f in fields) == tuple(rows[r.offset][f] for f in fields)
