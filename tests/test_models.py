"""Model queries train on the recorded feeds and report held-out quality."""

from eventide.plans import models, revenue


def test_segments_cover_every_user(spark, sf001):
    seg = models.user_segments(spark, sf001)
    users = revenue.user_order_stats(spark, sf001).select("user_id")
    assert users.subtract(seg.select("user_id")).count() == 0
    assert 1 < seg.select("segment").distinct().count() <= 4


def test_propensity_reports_train_and_test(spark, sf001):
    rows = {r.split: r for r in models.checkout_propensity_model(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].visits > 0 and 0 <= rows["test"].accuracy <= 1


def test_forecast_one_row_per_category(spark, sf001):
    rows = models.revenue_forecast_next_hour(spark, sf001).collect()
    assert sorted(r.category for r in rows) == sorted(
        ["Electronics", "Clothing", "Groceries", "Books", "Beauty"])
    assert len({r.hour_start for r in rows}) == 1 and rows[0].holdout_mae >= 0
