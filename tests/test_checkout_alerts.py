"""The checkout alert job on made-up events, over a restart, and against SQL on the recorded feeds."""

import datetime as dt
import json

from broker_rows import feed
from compare import diff, duck
from pyspark.sql import functions as F

from eventide.plans import common, live
from eventide.plans.duckdb_sql import duckdb_queries

DAY = dt.datetime(2026, 3, 14)


def topic(spark, name, rows):
    """``rows``: record hour, user, event time on the day, event type."""
    payloads = [json.dumps({"user_id": u, "timestamp": f"2026-03-14T{t}Z", "event_type": e, "session_id": f"s{i}", "order_id": str(i)})
                for i, (_, u, t, e) in enumerate(rows)]
    times = [DAY + dt.timedelta(hours=h, seconds=i) for i, (h, *_) in enumerate(rows)]
    return feed(spark, payloads, record_times=times).withColumn("topic", F.lit(name))


def test_alerts_come_once_over_a_restart(spark):
    activity = [(10, 1, "10:00:00", "checkout"), (10, 2, "10:00:00", "checkout"), (10, 3, "10:05:00", "checkout"),
                (10, 4, "10:05:00", "login"), (10, None, "10:05:00", "checkout"), (10, 5, "10:58:00", "checkout"),
                (11, None, "11:30:00", "login"), (12, 6, "10:40:00", "checkout"),  # the last one is late
                (12, 7, "12:29:59.999", "checkout"), (12, 8, "12:30:00", "checkout"), (12, 9, "13:30:00", "login")]
    orders = [(10, 1, "10:10:00", None), (10, 2, "10:10:00.001", None), (10, 3, "10:04:59", None), (10, 4, "10:50:00", None),
              (11, 5, "11:01:00", None), (11, None, "11:20:00", None), (12, 10, "12:50:00", None)]
    run = live.prepare_alerts(spark, topic(spark, "orders", orders), topic(spark, "userActivity", activity))
    live.replay_job(spark, run, stop=1, state_partitions=2)
    live.replay_job(spark, run, start=1, state_partitions=2)
    # The final watermark is 12:40. User 8's ten minutes end exactly there, so that checkout waits for the next move.
    assert sorted((r.user_id, r.session_id) for r in live.checkout_alerts(spark, run).collect()) == [("2", "s1"), ("3", "s2"), ("7", "s8")]


def test_alerts_of_recorded_feeds_match_sql(spark, sf0001):
    run = live.prepare_alerts(spark, common.order_feed(spark, sf0001), common.activity_feed(spark, sf0001))
    found = live.checkout_alerts(spark, live.replay_job(spark, run, state_partitions=2))
    expected = duck(sf0001).execute(duckdb_queries()["live_checkout_alerts"])
    assert [d[0] for d in expected.description] == found.columns
    rows = expected.fetchall()
    assert rows and not diff([tuple(r) for r in found.collect()], rows)
