"""Writers that start anew on existing tables, and live queries over feeds that grow."""

import datetime as dt
import json

from broker_rows import feed

from eventide import schemas
from eventide.plans import live
from eventide.session import new_run_dir
from eventide.streaming.sinks import KeyedMerger, SummaryAppender, read_summary

START = dt.datetime(2026, 3, 14, 10)


def summary(spark, *rows):
    return spark.createDataFrame([(START, START + dt.timedelta(minutes=5), c, "card", v, n) for c, v, n in rows],
                                 schemas.ORDER_SUMMARY)


def test_merger_continues_after_a_restart(spark):
    path = new_run_dir(spark, "keyed")
    KeyedMerger(schemas.ORDER_SUMMARY, schemas.ORDER_SUMMARY_KEYS, path)(summary(spark, ("A", 1.0, 1), ("B", 2.0, 1)), 0)
    for _ in range(2):  # the same batch is delivered twice, each time to a new writer
        KeyedMerger(schemas.ORDER_SUMMARY, schemas.ORDER_SUMMARY_KEYS, path)(summary(spark, ("B", 5.0, 2)), 1)
    rows = KeyedMerger(schemas.ORDER_SUMMARY, schemas.ORDER_SUMMARY_KEYS, path).current(spark).collect()
    assert sorted((r.category, r.total_revenue) for r in rows) == [("A", 1.0), ("B", 5.0)]


def test_appended_batch_replaces_itself(spark):
    path = new_run_dir(spark, "appended")
    for batch in (0, 1, 1):
        SummaryAppender(schemas.ORDER_SUMMARY, target=path)(summary(spark, ("A", float(batch), 1)), batch)
    assert read_summary(spark, path, schemas.ORDER_SUMMARY).count() == 2


def order_records(spark, ids, offset):
    return feed(spark, [json.dumps({"order_id": i, "category": "Books", "payment_method": "card", "amount": 2.0,
                                    "timestamp": "2026-03-14T10:01:00Z"}) for i in ids], start_offset=offset)


def test_live_queries_see_new_records_and_settings(spark):
    folder = new_run_dir(spark, "feeds")
    order_records(spark, ["a", "b"], 0).write.parquet(f"{folder}/order_feed.parquet")
    # One made-up visit event.
    feed(spark, [json.dumps({"event_id": "e", "user_id": 7, "event_type": "login", "device": "mobile", "location": "X",
                             "timestamp": "2026-03-14T10:00:00"})]).write.parquet(f"{folder}/activity_feed.parquet")
    assert [r.order_count for r in live.live_order_revenue(spark, folder).collect()] == [2]
    user = live.live_user_activity(spark, folder).first()
    assert (user.user_id, user.device, user.event_count) == ("7", "mobile", 1)
    assert live.activity_changelog(spark, folder).count() == 1 and live.activity_late_rows(spark, folder).count() == 0
    order_records(spark, ["c"], 2).write.mode("append").parquet(f"{folder}/order_feed.parquet")
    assert [r.order_count for r in live.live_order_revenue(spark, folder).collect()] == [3]
    assert live.summary_batch_preview(spark, folder).count() == 1
    sink = new_run_dir(spark, "sink")
    report = live.live_jobs_entry(spark, folder, sink=sink, size="1 minute", watermarks={"orders": "1 minute"})
    assert {r.job: (r.changelog_rows, r.current_keys, r.late_rows) for r in report.collect()} == {"orders": (1, 1, 0), "activity": (1, 1, 0)}
    assert read_summary(spark, f"{sink}/orders", schemas.ORDER_SUMMARY).first().window_end == START + dt.timedelta(minutes=2)
    assert live.activity_stream_resume(spark, folder).count() == 1
