"""Scale-minded operators checked against brute-force versions on small built inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F
from eventide.operators.ranking import global_top_k
from eventide.operators.revenue import category_pairs, heavy_user_share
from eventide.plans.feeds import first_copies

BASE = dt.datetime(2026, 3, 14, 0, 0, 0)


def test_global_top_k_keeps_edge_ties(spark):
    values = [9.0, 9.0, 7.0, 7.0, 7.0, 5.0, 3.0, None, 3.0]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "u string, r double")
    got = sorted((r.rank, r.u) for r in global_top_k(df, "r", 3).collect())
    assert got == [(1, "0"), (1, "1"), (3, "2"), (3, "3"), (3, "4")]
    assert global_top_k(df, "r", 6).count() == 6
    assert global_top_k(df, "r", 7).filter(F.col("rank") == 7).count() == 2


def brute_gap_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = {}
    for u, s, d, t in rows:
        if u is not None:
            by_user.setdefault(u, []).append((t, s, d))
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        cur = None
        for t, s, d in items:
            if cur is None or t - cur["last"] >= gap:
                cur = {"first": t, "last": t, "n": 0, "s": set(), "d": set()}
                out.append((u, cur))
            cur["last"], cur["n"] = t, cur["n"] + 1
            if s is not None:
                cur["s"].add(s)
            if d is not None:
                cur["d"].add(d)
    return sorted((u, c["first"], c["last"], c["n"], len(c["s"]), len(c["d"])) for u, c in out)


def test_category_pairs_and_heavy_user(spark):
    rows = [("1", "Books"), ("1", "Beauty"), ("1", "Books"), ("2", "Books"), ("2", "Beauty"),
            ("3", "books"), ("3", "Clothing"), ("4", "Clothing"), ("4", "Electronics"),
            (None, "Books")]
    df = spark.createDataFrame([(u, c, BASE) for u, c in rows],
                               "user_id string, category string, timestamp timestamp")
    pairs = {(r.category_a, r.category_b): r.users for r in category_pairs(df).collect()}
    assert pairs == {("Beauty", "Books"): 2, ("Clothing", "Electronics"): 1}
    heavy = heavy_user_share(df).first()
    assert (heavy.top_user, heavy.top_orders, heavy.orders) == ("1", 3, 10)


def test_first_copies_keep_earliest_record(spark):
    rows = [("a", BASE, 1, 5), ("a", BASE, 0, 9), ("a", BASE + dt.timedelta(seconds=1), 0, 1),
            ("b", BASE, 2, 2), (None, BASE, 0, 3), (None, BASE, 0, 4)]
    df = spark.createDataFrame(rows, "order_id string, record_time timestamp, partition int, "
                                     "offset long")
    kept = sorted(((r.partition, r.offset), r.order_id)
                  for r in first_copies(df, "order_id").collect())
    assert kept == [((0, 3), None), ((0, 4), None), ((0, 9), "a"), ((2, 2), "b")]
