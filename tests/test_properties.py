"""Property: with nothing late, the live changelog's current values equal the batch summary."""

import datetime as dt
import json

from broker_rows import feed
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import events
from eventide.operators.changelog import current_values
from eventide.operators.summaries import order_summary
from eventide.plans import live
from eventide.session import new_run_dir
from eventide.sources.replay import FeedReplay
from eventide.streaming.jobs import ORDERS

BASE = dt.datetime(2026, 3, 15, 20, 0, 0)

# Made-up orders: (minute within a three-hour span, category, amount or null).
orders = st.lists(st.tuples(st.integers(0, 179), st.sampled_from(["Books", "Beauty", None]),
                            st.one_of(st.none(), st.decimals("0.01", "500", places=2))),
                  min_size=1, max_size=25)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=orders)
def test_current_values_equal_backfill_without_late_rows(spark, rows):
    payloads, times = [], []
    for i, (minute, cat, amount) in enumerate(sorted(rows, key=lambda r: r[0])):
        t = BASE + dt.timedelta(minutes=minute, seconds=i % 60)
        payloads.append(json.dumps({"order_id": f"p{i}", "category": cat, "payment_method": "cod",
                                    "amount": None if amount is None else float(amount),
                                    "timestamp": t.isoformat() + "Z"}))
        times.append(t + dt.timedelta(seconds=1))
    records = feed(spark, payloads, record_times=times)
    root = new_run_dir(spark, "prop")
    run = live.LiveRun(ORDERS, FeedReplay(spark, records, root), f"{root}/summary",
                       f"{root}/checkpoint", watermark="10 minutes")
    live.replay_job(spark, run)
    assert live.late_rows_of(spark, run).count() == 0
    cur = current_values(live.changelog_of(spark, run).drop("batch_id"), ORDERS.keys,
                         ORDERS.count_column)
    batch = order_summary(events.orders(records))
    assert sorted(map(tuple, cur.collect()), key=str) == sorted(map(tuple, batch.collect()),
                                                                key=str)
