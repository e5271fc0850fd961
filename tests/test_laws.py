"""Laws the queries must obey on the recorded feeds."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import common, feeds, live, revenue, summaries


def test_quarantine_plus_summary_is_every_record(spark, sf001):
    for bad, backfill, feed, count in (
            (feeds.order_bad_messages, summaries.order_summary_backfill, common.order_feed,
             "order_count"),
            (feeds.activity_bad_messages, summaries.activity_summary_backfill,
             common.activity_feed, "event_count")):
        total = backfill(spark, sf001).agg(F.sum(count)).first()[0]
        assert bad(spark, sf001).count() + total == feed(spark, sf001).count()


def test_archive_and_quarantine_split_the_feed(spark, sf001):
    archive = live.order_archive(spark, sf001)
    n = archive.count()
    assert n == archive.select("partition", "offset").distinct().count()
    assert n + feeds.order_bad_messages(spark, sf001).count() == common.order_feed(
        spark, sf001).count()


def test_late_rows_explain_the_live_gap(spark, sf0001):
    keys = ["window_start", "category", "payment_method"]
    full = summaries.order_summary_backfill(spark, sf0001).select(
        *keys, F.col("order_count").alias("full"))
    cur = live.live_order_revenue(spark, sf0001).select(*keys, F.col("order_count").alias("cur"))
    late = live.order_late_rows(spark, sf0001)
    decoded = common.orders(spark, sf0001).select("partition", "offset", "category",
                                                 "payment_method")
    lost = (late.join(decoded, ["partition", "offset"]).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("lost")))
    cond = [full[k].eqNullSafe(cur[k]) for k in keys]
    gap = full.join(cur, cond, "left").select(
        *[full[k] for k in keys], (F.col("full") - F.coalesce(F.col("cur"), F.lit(0))).alias("gap"))
    mism = gap.join(lost, [gap[k].eqNullSafe(lost[k]) for k in keys], "full").filter(
        F.coalesce(F.col("gap"), F.lit(0)) != F.coalesce(F.col("lost"), F.lit(0)))
    assert mism.count() == 0
    log = live.order_changelog(spark, sf0001)
    w = Window.partitionBy(*keys).orderBy("batch_id")
    steps = log.withColumn("prev", F.lag("order_count").over(w))
    assert steps.filter(F.col("order_count") <= F.col("prev")).count() == 0


def test_rollups_and_shares(spark, sf001):
    roll = revenue.revenue_rollup_daily(spark, sf001)
    top = roll.filter("level = 3").first().orders
    assert top == roll.filter("level = 2").agg(F.sum("orders")).first()[0]
    share = revenue.payment_method_share_daily(spark, sf001).groupBy("day").agg(
        F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in share.collect())
    orders = common.orders(spark, sf001).count()
    slide = revenue.sliding_window_revenue(spark, sf001).agg(F.sum("orders")).first()[0]
    assert slide == 3 * orders


def test_buyers_and_cohorts(spark, sf001):
    nb = revenue.new_buyers_daily(spark, sf001).collect()
    assert all(0 <= r.new_buyers <= r.buyers and r.returning == r.buyers - r.new_buyers
               for r in nb)
    ret = revenue.buyer_retention_daily(spark, sf001)
    same = ret.filter(F.col("cohort_day") == F.col("active_day")).collect()
    assert same and all(r.users == r.cohort_size for r in same)


def test_dedup_never_exceeds_backfill(spark, sf001):
    keys = ["window_start", "category", "payment_method"]
    d = summaries.order_dedup_revenue(spark, sf001).select(*keys, F.col("order_count").alias("d"))
    b = summaries.order_summary_backfill(spark, sf001).select(*keys,
                                                              F.col("order_count").alias("b"))
    j = d.join(b, [d[k].eqNullSafe(b[k]) for k in keys], "left")
    assert j.filter(F.col("b").isNull() | (F.col("d") > F.col("b"))).count() == 0
