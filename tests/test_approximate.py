"""Approximate queries stay within their stated error on the recorded feeds."""

import math

from compare import duck

from eventide.plans import revenue


def _positions(values, got):
    return [i + 1 for i, v in enumerate(values) if v == got]


def _within(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    return any(abs(p - target) <= 0.01 * n for p in _positions(values, got))


def test_amount_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    from eventide.plans.common import DECODED_FEEDS_SQL
    exact = {}
    for cat, amount in con.execute(DECODED_FEEDS_SQL + " SELECT category, amount FROM orders_t "
                                   "WHERE amount IS NOT NULL").fetchall():
        exact.setdefault(cat, []).append(amount)
    rows = revenue.order_amount_quantiles(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        vals = sorted(exact[r.category])
        assert r.n == len(vals) and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within(vals, q, got), (r.category, q, got)


def test_approx_buyers_error_bounds(spark, sf001):
    con = duck(sf001)
    from eventide.plans.common import DECODED_FEEDS_SQL
    exact = dict(((h, c), n) for h, c, n in con.execute(
        DECODED_FEEDS_SQL + " SELECT date_trunc('hour', \"timestamp\"), category, "
        "count(DISTINCT user_id) FROM orders_t WHERE user_id IS NOT NULL GROUP BY 1, 2").fetchall())
    rows = revenue.distinct_buyers_approx(spark, sf001).collect()
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        want = exact[(r.hour_start, r.category)]
        if want <= 10:
            assert r.approx_buyers == want
        assert abs(r.approx_buyers - want) <= 0.10 * want
        close += abs(r.approx_buyers - want) <= 0.05 * want
    assert close >= 0.95 * len(rows)
