"""The repair job on made-up broken messages, and the fields that producers send."""

import json

from broker_rows import feed

from eventide import schemas
from eventide.operators.quality import sent_fields
from eventide.plans.repair import MessageRepair
from eventide.session import new_run_dir
from eventide.streaming.publish import OUTLETS

ORDERS = OUTLETS[0]


def order(order_id, **more):
    return {"order_id": order_id, "amount": 12.5, "user_id": 7, "timestamp": "soon", **more}


def test_mended_messages_are_sent_once(spark):
    # Made up for the test: arrays, cut texts and orders without a usable time.
    payloads = [json.dumps(order("a")), json.dumps([order("b", timestamp="2026-03-14T09:00:00Z"), order("a"), 5, "text", order("old")]),
                "[]", None, " ", '{"order_id": "c"', json.dumps(order("b")), json.dumps({"amount": 1}), json.dumps([json.dumps(order("x"))]),
                json.dumps(order("é", note="[1]")) + " ", json.dumps(order("d")) + "{}"]
    bad = feed(spark, payloads)
    counted = spark.createDataFrame([("old",), (None,)], "order_id string")
    job = MessageRepair(spark, new_run_dir(spark, "repair-test"))
    job.run(ORDERS, bad.where("offset < 6"), counted)
    job.run(ORDERS, bad, counted)
    rows = job.outcomes(ORDERS).collect()
    got = {(r.offset, r.item): r.outcome for r in rows}
    assert len(got) == len(rows)
    assert got == {(0, 0): "sent", (1, 0): "sent", (1, 1): "known", (1, 2): "rejected", (1, 3): "rejected", (1, 4): "known",
                   **{(i, 0): "rejected" for i in (2, 3, 4, 5, 7, 8, 10)}, (6, 0): "known", (9, 0): "sent"}
    values = {json.loads(r.value)["order_id"]: json.loads(r.value) for r in rows if r.outcome == "sent"}
    assert values["a"]["timestamp"] == "2026-03-14T10:00:00.000000Z" and values["b"]["timestamp"] == "2026-03-14T09:00:00.000000Z"
    assert values["b"]["user_id"] == "7" and values["b"]["amount"] == 12.5 and set(values) == {"a", "b", "é"}
    job.run(ORDERS, bad, counted)
    assert sorted(map(str, job.outcomes(ORDERS).collect())) == sorted(map(str, rows))
    sent = spark.read.option("recursiveFileLookup", "true").parquet(f"{job.folder}/sent/orders")
    assert sorted(json.loads(r.value)["order_id"] for r in sent.collect()) == ["a", "b", "é"]
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{job.folder}/rejected/orders").count() == 9


def test_fields_as_sent(spark):
    payloads = [json.dumps({"order_id": 5, "amount": "12", "Amount": 3, "more": {"x": [1]}, "list": [], "flag": True, "timestamp": None}),
                json.dumps({"amount": 1.25, "order_id": "a", "a.b \"c\"": 1e300}), "[1]", None, "{", "{}"]
    got = {(r.field, r.json_type): (r.records, r.lost) for r in sent_fields(feed(spark, payloads), schemas.ORDER).collect()}
    assert got == {("order_id", "number"): (1, 0), ("order_id", "string"): (1, 0), ("amount", "string"): (1, 1), ("amount", "number"): (1, 0),
                   ("Amount", "number"): (1, 1), ("more", "object"): (1, 1), ("list", "array"): (1, 1), ("flag", "boolean"): (1, 1),
                   ("timestamp", "null"): (1, 0), ('a.b "c"', "number"): (1, 1)}
