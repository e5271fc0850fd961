"""Edge cases of the two windowed summaries."""

import datetime as dt


from eventide.operators.summaries import activity_summary, order_summary


def _orders(spark, rows):
    return spark.createDataFrame(
        rows, "order_id string, category string, payment_method string, amount double, "
              "timestamp timestamp")


def T(s):
    return dt.datetime.fromisoformat("2024-01-01T" + s)


def test_order_windows_nulls_and_repeats(spark):
    rows = [("a", "Books", "card", 10.0, T("10:04:59.999999")),
            ("b", "Books", "card", 1.0, T("10:05:00")),
            ("c", "Toys", "cod", None, T("10:01:00")),
            ("d", "Books", "wallet", 10.0, T("10:02:00")), ("d", "Books", "wallet", 10.0,
                                                            T("10:02:00")),
            ("e", None, "card", 2.5, T("10:03:00")), ("f", "Books", "card", 3.0, None)]
    out = {(r.window_start.time().isoformat(), r.category, r.payment_method):
           (r.total_revenue, r.order_count, r.window_end)
           for r in order_summary(_orders(spark, rows)).collect()}
    assert out[("10:00:00", "Books", "card")][:2] == (10.0, 1)
    assert out[("10:05:00", "Books", "card")] == (1.0, 1, T("10:10:00"))
    assert out[("10:00:00", "Toys", "cod")][:2] == (None, 1)
    assert out[("10:00:00", "Books", "wallet")][:2] == (20.0, 2)
    assert out[("10:00:00", None, "card")][:2] == (2.5, 1)
    assert len(out) == 5


def test_exact_revenue_does_not_depend_on_order(spark):
    amounts = [0.1] * 10 + [0.2] * 7 + [1e6, 0.3]
    rows = [(str(i), "Books", "card", a, T("10:00:00")) for i, a in enumerate(amounts)]
    df = _orders(spark, rows)
    one = order_summary(df.repartition(1)).first().total_revenue
    many = order_summary(df.repartition(7)).first().total_revenue
    assert one == many == 1000002.7


def test_activity_durations_floor_each_bound(spark):
    rows = [("u1", "mobile", "X", "s1", T("10:00:00.900000")),
            ("u1", "mobile", "X", "s1", T("10:00:01.100000")),
            ("u2", "mobile", "X", "s2", T("10:00:00.100000")),
            ("u2", "mobile", "X", "s2", T("10:00:00.900000")),
            ("u3", "tablet", "Y", "s3", T("10:04:59")), ("u3", "tablet", "Y", "s3", T("10:05:01")),
            ("u4", "desktop", "Z", "s4", T("10:00:10")), ("u4", "desktop", "Z", "s5", T("10:04:10"))]
    df = spark.createDataFrame(rows, "user_id string, device string, location string, "
                                     "session_id string, timestamp timestamp")
    out = activity_summary(df).collect()
    by = {}
    for r in out:
        by.setdefault(r.user_id, []).append(r)
    assert by["u1"][0].session_duration_seconds == 1
    assert by["u2"][0].session_duration_seconds == 0
    assert sorted(r.session_duration_seconds for r in by["u3"]) == [0, 0] and len(by["u3"]) == 2
    assert by["u4"][0].event_count == 2 and by["u4"][0].session_duration_seconds == 240
