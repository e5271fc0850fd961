"""The visit and view jobs, side tables of late rows, lost runs and continuous publishing. All events are made up."""

import datetime as dt
import json

import pytest
from broker_rows import feed
from compare import diff, duck

from eventide import schemas
from eventide.functions.codec import decode_payload
from eventide.plans import live
from eventide.plans.duckdb_sql import duckdb_queries
from eventide.session import new_run_dir
from eventide.sources import feeds
from eventide.sources.replay import FeedReplay
from eventide.streaming.jobs import VISITS

DAY = dt.datetime(2026, 3, 14)


def visit_run(spark, rows):
    """``rows``: record hour, session, user, event type, event time on the day."""
    payloads = [json.dumps({"event_id": str(i), "session_id": s, "user_id": u, "event_type": e, "timestamp": f"2026-03-14T{t}Z"})
                for i, (_, s, u, e, t) in enumerate(rows)]
    root = new_run_dir(spark, "visits")
    records = feed(spark, payloads, record_times=[DAY + dt.timedelta(hours=h, seconds=i) for i, (h, *_) in enumerate(rows)])
    return live.LiveRun(VISITS, FeedReplay(spark, records, root), f"{root}/summary", f"{root}/checkpoint")


VISIT_ROWS = [
    (10, "a", 9, "login", "10:00:00"), (10, "a", 10, "search", "10:29:59.999999"),  # one visit
    (10, "b", 1, "login", "10:00:00"), (10, "b", 1, "checkout", "10:30:00"),  # exactly 30 minutes: two visits
    (10, "c", None, "login", "10:20:00"),
    (11, "c", 5, "logout", "10:45:00"), (11, None, 5, "login", "11:20:00"),  # only the watermark moves on, to 11:18
    (12, "a", 9, "search", "10:30:00"),  # late: its visit would have ended at 11:00
    (12, "c", 5, "login", "11:05:00"),  # within 30 minutes of the last event, but that visit has ended
    (13, "d", 5, "login", "13:00:00"), (13, "e", 5, "login", "12:27:00"),
]


def test_visits_come_out_once_when_they_end(spark):
    run = visit_run(spark, VISIT_ROWS)
    live.replay_job(spark, run, stop=2, state_partitions=2)
    live.replay_job(spark, run, start=2, state_partitions=2)
    got = sorted(tuple(r) for r in live.conform(spark.read.parquet(run.sink), schemas.VISIT).collect())

    def at(text):
        return dt.datetime.fromisoformat(f"2026-03-14T{text}")
    assert got == [
        ("a", "10", at("10:00:00"), at("10:29:59.999999"), 1799, 2, False, False),
        ("b", "1", at("10:00:00"), at("10:00:00"), 0, 1, False, False),
        ("b", "1", at("10:30:00"), at("10:30:00"), 0, 1, True, False),
        ("c", "5", at("10:20:00"), at("10:45:00"), 1500, 2, False, True),
        ("c", "5", at("11:05:00"), at("11:05:00"), 0, 1, False, False),
        ("e", "5", at("12:27:00"), at("12:27:00"), 0, 1, False, False)]


def test_no_step_is_moved_away_from_an_idle_query(spark, monkeypatch):
    run, hide, idle = visit_run(spark, VISIT_ROWS), FeedReplay.hide, []

    def watched(replay, index):
        idle.extend(q.status["message"] for q in spark.streams.active if not q.status["isTriggerActive"] or "Waiting" in q.status["message"])
        hide(replay, index)
    monkeypatch.setattr(FeedReplay, "hide", watched)
    live.replay_job(spark, run, state_partitions=1)
    assert not idle and not run.replay.in_view


def test_ended_visits_release_their_state(spark):
    run = visit_run(spark, [(h, f"s{h}{i}", 1, "login", f"{h}:00:00") for h in range(10, 15) for i in range(20)])
    kept = []
    live.run_steps([(run.replay, run.starter(run.writer(), 2))],
                   on_step=lambda i, qs: kept.append(qs[0].lastProgress["stateOperators"][0]["numRowsTotal"]))
    assert kept == [20] * 5


def test_live_view_job_and_late_rows_match_sql(spark, sf0001):
    con, sql = duck(sf0001), duckdb_queries()
    for name in ("view_summary_live", "late_rows_by_delay"):
        found = getattr(live, name)(spark, sf0001)
        expected = con.execute(sql[name])
        assert [d[0] for d in expected.description] == found.columns
        assert not diff([tuple(r) for r in found.collect()], expected.fetchall())
    late = live.live_run(spark, sf0001, "orders")
    assert live.late_table(spark, late).count() == live.late_rows_of(spark, late).count() > 0


def test_lost_run_is_replayed(spark, tmp_path):
    folder = f"{tmp_path}/feeds"
    order = json.dumps({"order_id": "a", "category": "Books", "payment_method": "card", "amount": 2.0, "timestamp": "2026-03-14T10:01:00Z"})
    feed(spark, [order]).write.parquet(f"{folder}/order_feed.parquet")
    feed(spark, ["{}"]).write.parquet(f"{folder}/activity_feed.parquet")
    assert live.live_order_revenue(spark, folder).count() == 1
    run = live.live_run(spark, folder, "orders")
    # Point the kept run at a folder that does not exist, as if the shared folder had been emptied.
    run.sink += "-gone"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        live.changelog_of(spark, run).collect()
    assert live.live_order_revenue(spark, folder).count() == 1


def test_publishing_over_a_restart_sends_every_message_once(spark, sf0001):
    sent = live.live_feed_publish(spark, sf0001).collect()
    assert len({(r.topic, r.source_partition, r.source_offset) for r in sent}) == len(sent)
    for topic, schema, key in (("orders", schemas.ORDER, "order_id"), ("userActivity", schemas.ACTIVITY, "event_id"),
                               ("productViews", schemas.PRODUCT_VIEW, "view_id")):
        source = decode_payload(feeds.read_table(spark, sf0001, feeds.FEED_TABLES[topic]), schema, keep=("partition", "offset"))
        own = spark.createDataFrame([(r.source_partition, r.source_offset, r.value) for r in sent if r.topic == topic],
                                    "partition int, offset long, value string")
        again = decode_payload(own, schema, keep=("partition", "offset"))
        assert sorted(map(str, again.collect())) == sorted(map(str, source.where(f"{key} is not null").collect()))


def test_topic_reader_options(monkeypatch):
    """What the Kafka reader gets, without a broker or the connector."""
    class Reader:
        def __init__(self):
            self.options, self.kind = {}, None

        def format(self, kind):
            self.kind = kind
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            return self

    class Session:
        readStream = Reader()
    got = feeds.read_topic(Session(), "one:9092,two:9092", "orders", "earliest", 5000, {"kafka.security.protocol": "SSL"})
    assert got.kind == "kafka"
    assert got.options == {"kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "orders", "startingOffsets": "earliest",
                           "maxOffsetsPerTrigger": "5000", "kafka.security.protocol": "SSL"}
