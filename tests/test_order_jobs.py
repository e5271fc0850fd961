"""Attribution, cleaning, daily figures and recommendations on made-up orders."""

import datetime as dt
import json
import random

from broker_rows import feed

from eventide.operators.attribution import latest_before
from eventide.operators.recommendations import baskets, fit_preferences, hit_rates, recommend
from eventide.plans import common, orders
from eventide.plans.daily import DailyMetrics, record_dates
from eventide.session import new_run_dir

START = dt.datetime(2026, 3, 14)
EVENT = "user_id string, timestamp timestamp, record_time timestamp, partition int, offset long"


def test_latest_before_with_a_busy_user_and_ties(spark):
    rng = random.Random(8)

    def events(n, users):
        return [(rng.choice(users), START + dt.timedelta(seconds=rng.choice([rng.randrange(20_000), 600 * rng.randrange(30)])),
                 START + dt.timedelta(seconds=rng.randrange(3)), rng.randrange(2), i) for i in range(n)]
    left, right = events(600, ["42", "42", "7", "8", None]), events(500, ["42", "42", "7", None])
    found = latest_before(spark.createDataFrame(left, EVENT), {"seen": spark.createDataFrame(right, EVENT)}).collect()
    assert len(found) == len(left)
    for row in found:
        options = [r[1:] for r in right if r[0] == row.user_id and r[0] is not None and r[1] <= row.timestamp]
        assert (tuple(row.seen) if row.seen else None) == max(options, default=None)


def test_every_record_is_clean_or_rejected_with_a_reason(spark, sf0001):
    folder = new_run_dir(spark, "cleaning")
    orders.clean_orders(spark, sf0001, f"{folder}/clean", f"{folder}/rejects")
    clean, rejects = spark.read.parquet(f"{folder}/clean"), spark.read.parquet(f"{folder}/rejects")
    assert clean.count() + rejects.count() == common.order_feed(spark, sf0001).count()
    assert clean.select("order_id").distinct().count() == clean.count()
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"no_payload", "malformed", "no_event_time", "no_order_id", "resent"} and "resent" in reasons


def test_repeated_daily_runs_change_nothing(spark, sf0001):
    job = DailyMetrics(spark, new_run_dir(spark, "daily"))
    dates = record_dates(spark, sf0001)
    for run_date in dates:
        job.run(sf0001, run_date)
    before = sorted(job.history().collect()), sorted(job.current().collect())
    for run_date in (dates[0], dates[-1]):
        job.run(sf0001, run_date)
    assert (sorted(job.history().collect()), sorted(job.current().collect())) == before
    assert len({r.day for r in before[1]}) == len(before[1])


def test_recommendations_follow_taste(spark):
    # Two groups of buyers who buy within their half of the catalog; product 1 is popular with all.
    rng = random.Random(9)
    products = spark.createDataFrame([(i,) for i in range(1, 31)], "product_id long")
    rows = [(f"{side}{u}", p, START + dt.timedelta(minutes=rng.randrange(10_000)))
            for side in (0, 1) for u in range(120) for p in {1, *rng.sample(range(2 + side * 14, 16 + side * 14), 7)}]
    rows += [("all", p, START) for p in range(1, 31)] + [("most", p, START) for p in range(1, 27)]
    bought = spark.createDataFrame(rows, "user_id string, product_id long, timestamp timestamp")
    held = baskets(bought)
    got = {}
    for r in recommend(held, fit_preferences(held, products)).collect():
        got.setdefault(r.user_id, []).append((r["rank"], r.product_id, r.score))
    own = {r.user_id: set(r.bought) for r in held.collect()}
    assert "all" not in got and len(got["most"]) == 4
    for user, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, len(found) + 1))
        assert not {f[1] for f in found} & own[user]
        assert all(a[2] >= b[2] for a, b in zip(found, found[1:]))
    rates = {r.model: r.hit_rate for r in hit_rates(bought, products).collect()}
    assert rates["preferences"] > 1.3 * rates["popularity"]


def test_quoted_amounts_and_spellings(spark, tmp_path):
    payloads = [{"order_id": "a", "category": " bOOks", "payment_method": "CARD ", "amount": "-12.50", "product_id": 999},
                {"order_id": "b", "category": "Toys", "payment_method": "cash", "amount": "1e3", "product_id": "101"},
                {"order_id": "a", "category": "Books", "payment_method": "card", "amount": 5}, {"order_id": None}]
    feed(spark, [json.dumps({**p, "timestamp": "2026-03-14T10:00:00Z"}) for p in payloads]).write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([(101, "Beauty")], "product_id long, category string").write.parquet(f"{tmp_path}/products.parquet")
    got = {r.order_id: (r.category, r.payment_method, r.amount) for r in orders.order_cleaning(spark, str(tmp_path)).collect()}
    assert got == {"a": ("Books", "card", -12.5), "b": ("Beauty", None, None)}
