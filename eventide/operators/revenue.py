"""Order analytics over decoded orders (rows with an event time, repeats counted)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeline import hour_start, minute_start, utc_day
from eventide.operators.ranking import global_top_k, rank_within
from eventide.operators.summaries import exact_sum
from eventide.schemas import CATEGORIES, PAYMENT_METHODS

DEC = "decimal(38,6)"


def _dec(col: str = "amount") -> Column:
    return F.col(col).try_cast(DEC)


def revenue_by(orders: DataFrame, *keys: Column, revenue: str = "revenue",
               count: str = "orders") -> DataFrame:
    """Revenue (sum of non-null amounts, null if none) and row count per key."""
    return orders.groupBy(*keys).agg(exact_sum("amount").alias(revenue),
                                     F.count(F.lit(1)).alias(count))


def by_category_hourly(orders: DataFrame) -> DataFrame:
    return revenue_by(orders, hour_start("timestamp").alias("hour_start"), F.col("category"))


def by_payment_daily(orders: DataFrame) -> DataFrame:
    return revenue_by(orders, utc_day("timestamp").alias("day"), F.col("payment_method"))


def payment_share_daily(orders: DataFrame) -> DataFrame:
    """Each payment method's share of the day's revenue (null share when the day sums to 0)."""
    priced = orders.filter(F.col("amount").isNotNull())
    per = priced.groupBy(utc_day("timestamp").alias("day"), "payment_method").agg(
        F.sum(_dec()).alias("rev"))
    w = Window.partitionBy("day")
    per = per.withColumn("day_rev", F.sum("rev").over(w))
    return per.select("day", "payment_method", F.col("rev").cast("double").alias("revenue"),
                      F.col("day_rev").cast("double").alias("day_revenue"),
                      F.when(F.col("day_rev") != 0, (F.col("rev").cast("double")
                                                     / F.col("day_rev").cast("double")))
                      .alias("share"))


def payment_pivot_daily(orders: DataFrame) -> DataFrame:
    """Daily revenue per category with one column per canonical payment method."""
    def rev(cond: Column) -> Column:
        return F.sum(F.when(cond, _dec())).cast("double")
    pm = F.col("payment_method")
    other = pm.isNull() | ~pm.isin(*PAYMENT_METHODS)
    return orders.groupBy(utc_day("timestamp").alias("day"), "category").agg(
        *[rev(pm == m).alias(m) for m in PAYMENT_METHODS], rev(other).alias("other"),
        F.count(F.lit(1)).alias("orders"))


def rollup_daily(orders: DataFrame) -> DataFrame:
    """Revenue with subtotals: (day, category, payment), (day, category), (day), overall."""
    g = (orders.withColumn("day", utc_day("timestamp"))
         .rollup("day", "category", "payment_method")
         .agg(exact_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return g.select(level.cast("int").alias("level"), "day", "category", "payment_method",
                    "revenue", "orders")


def category_rank_hourly(orders: DataFrame, k: int = 3) -> DataFrame:
    hourly = by_category_hourly(orders).filter(F.col("revenue").isNotNull())
    return rank_within(hourly, ["hour_start"], "revenue", k).select(
        "hour_start", F.col("rank").cast("int"), "category", "revenue", "orders")


def window_revenue(orders: DataFrame, size: str = "5 minutes") -> DataFrame:
    return orders.groupBy(F.window("timestamp", size).start.alias("window_start"),
                          "category").agg(exact_sum("amount").alias("revenue"))


def window_growth(orders: DataFrame) -> DataFrame:
    """Each category's window revenue against the window 5 minutes earlier."""
    cur = window_revenue(orders)
    prev = cur.select((F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("ws"),
                      F.col("category").alias("pcat"), F.col("revenue").alias("previous_revenue"))
    j = cur.join(prev, (cur.window_start == prev.ws) & cur.category.eqNullSafe(prev.pcat), "left")
    return j.select("window_start", "category", "revenue", "previous_revenue",
                    (F.col("revenue") - F.col("previous_revenue")).alias("change"))


def cumulative_daily(orders: DataFrame) -> DataFrame:
    """Running revenue per category through each UTC day, window by window."""
    per = (orders.filter(F.col("amount").isNotNull())
           .groupBy(F.window("timestamp", "5 minutes").start.alias("window_start"), "category")
           .agg(F.sum(_dec()).alias("rev")))
    w = (Window.partitionBy("category", utc_day("window_start")).orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("window_start", "category", F.col("rev").cast("double").alias("revenue"),
                      F.sum("rev").over(w).cast("double").alias("running_revenue"))


def average_order_value(orders: DataFrame) -> DataFrame:
    priced = orders.filter(F.col("amount").isNotNull())
    return priced.groupBy(utc_day("timestamp").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("priced_orders"),
        F.avg(_dec()).cast("double").alias("average_amount"),
        F.max("amount").alias("max_amount"))


def peak_minute_daily(orders: DataFrame) -> DataFrame:
    """Busiest minute of each day (earliest on a tie) and the day's total."""
    per_min = orders.groupBy(minute_start("timestamp").alias("m")).agg(
        F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.unix_micros("m")).alias("neg"), F.col("m")))
    return (per_min.groupBy(utc_day("m").alias("day"))
            .agg(best.alias("b"), F.sum("n").alias("day_orders"))
            .select("day", F.col("b.m").alias("minute_start"), F.col("b.n").alias("orders"),
                    F.col("day_orders").cast("long")))


def user_totals(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("amount").alias("revenue"),
        F.min("timestamp").alias("first_order"), F.max("timestamp").alias("last_order"),
        F.count_distinct(utc_day("timestamp")).cast("int").alias("active_days"))


def top_spenders(orders: DataFrame, k: int = 100) -> DataFrame:
    per_user = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(exact_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
                .filter(F.col("revenue").isNotNull()))
    return global_top_k(per_user, "revenue", k).select(
        F.col("rank").cast("int"), "user_id", "revenue", "orders")


def buyers_per_window(orders: DataFrame) -> DataFrame:
    w = F.window("timestamp", "5 minutes")
    return orders.groupBy(w.alias("w")).agg(
        F.count_distinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("orders")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "buyers", "orders")


def approx_buyers_hourly(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct buyers per hour and category from mergeable HLL sketches.

    Small counts are exact (the sketch keeps a list of coupons until it grows);
    large ones have a relative standard error near 1.04 / sqrt(2^lg_k).
    """
    return (orders.filter(F.col("user_id").isNotNull())
            .groupBy(hour_start("timestamp").alias("hour_start"), "category")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_buyers"),
                 F.count(F.lit(1)).alias("orders")))


def amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    priced = orders.filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# Amount bands of the order histogram: label, lower bound (inclusive), upper bound.
AMOUNT_BANDS = [("0-10", 0, 10), ("10-25", 10, 25), ("25-50", 25, 50), ("50-100", 50, 100),
                ("100-250", 100, 250), ("250-500", 250, 500), ("500-1000", 500, 1000),
                ("1000-5000", 1000, 5000), ("5000+", 5000, None)]


def amount_band(amount: Column) -> Column:
    expr = F.when(amount.isNull(), F.lit("missing")).when(amount < 0, F.lit("negative"))
    for name, low, high in AMOUNT_BANDS:
        cond = amount >= low if high is None else (amount >= low) & (amount < high)
        expr = expr.when(cond, F.lit(name))
    return expr


def amount_histogram(orders: DataFrame) -> DataFrame:
    return revenue_by(orders, F.col("category"), amount_band(F.col("amount")).alias("band"),
                      revenue="revenue", count="orders").select(
        "category", "band", "orders", "revenue")


def first_days(orders: DataFrame) -> DataFrame:
    """Each buyer's first UTC order day."""
    return (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(utc_day(F.min("timestamp")).alias("first_day")))


def active_days(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("user_id").isNotNull())
            .select("user_id", utc_day("timestamp").alias("day")).distinct())


def new_buyers_daily(orders: DataFrame) -> DataFrame:
    new = first_days(orders).groupBy(F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_buyers"))
    buyers = active_days(orders).groupBy("day").agg(F.count(F.lit(1)).alias("buyers"))
    j = buyers.join(new, "day", "left").fillna(0, ["new_buyers"])
    return j.select("day", "new_buyers", "buyers",
                    (F.col("buyers") - F.col("new_buyers")).alias("returning"))


def retention_daily(orders: DataFrame) -> DataFrame:
    cohorts = first_days(orders)
    sizes = cohorts.groupBy(F.col("first_day").alias("cohort_day")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    acts = active_days(orders).join(cohorts, "user_id")
    cells = acts.groupBy(F.col("first_day").alias("cohort_day"),
                         F.col("day").alias("active_day")).agg(F.count(F.lit(1)).alias("users"))
    return cells.join(sizes, "cohort_day").select("cohort_day", "active_day", "users",
                                                  "cohort_size")


def category_pairs(orders: DataFrame) -> DataFrame:
    """Users buying in both categories of each canonical pair.

    Each buyer gets one flag per category; the pair counts are then plain
    sums, so no per-user pairs are materialized.
    """
    cats = sorted(CATEGORIES)
    flags = (orders.filter(F.col("user_id").isNotNull() & F.col("category").isin(*cats))
             .groupBy("user_id")
             .agg(*[F.max(F.when(F.col("category") == c, 1).otherwise(0)).alias(f"c{i}")
                    for i, c in enumerate(cats)]))
    pairs = [(i, j) for i in range(len(cats)) for j in range(i + 1, len(cats))]
    sums = flags.agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"p{i}_{j}")
                       for i, j in pairs])
    stack = ", ".join(f"'{cats[i]}', '{cats[j]}', p{i}_{j}" for i, j in pairs)
    long = sums.select(F.expr(f"stack({len(pairs)}, {stack}) as (category_a, category_b, users)"))
    return long.filter(F.col("users") > 0).select("category_a", "category_b",
                                                  F.col("users").cast("long"))


def heavy_user_share(orders: DataFrame) -> DataFrame:
    """Per hour, the busiest non-null user (smallest id on a tie) and its share."""
    per = orders.groupBy(hour_start("timestamp").alias("hour_start"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("user_id").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("user_id"), F.col("n"))))
    agg = per.groupBy("hour_start").agg(top.alias("t"), F.sum("n").alias("orders"))
    top_orders = F.coalesce(F.col("t.n"), F.lit(0))
    return agg.select("hour_start", F.col("t.user_id").alias("top_user"),
                      top_orders.cast("long").alias("top_orders"),
                      F.col("orders").cast("long"),
                      (top_orders / F.col("orders")).cast("double").alias("order_share"))


def sliding_revenue(orders: DataFrame, slide_minutes: int = 5, windows: int = 3) -> DataFrame:
    """Revenue per category in windows of ``windows * slide`` minutes, every ``slide``.

    Orders are first summed per slide step, then each step's totals are added
    to the windows that cover it, so raw rows are shuffled once.
    """
    step = orders.groupBy(F.window("timestamp", f"{slide_minutes} minutes").start.alias("s"),
                          "category").agg(F.sum(_dec()).alias("rev"),
                                          F.count(F.lit(1)).alias("n"))
    offsets = F.array(*[F.lit(i * slide_minutes) for i in range(windows)])
    spread = step.select("s", "category", "rev", "n", F.explode(offsets).alias("back")).select(
        (F.col("s") - F.make_interval(mins=F.col("back"))).alias("window_start"),
        "category", "rev", "n")
    length = F.expr(f"INTERVAL {slide_minutes * windows} MINUTES")
    return (spread.groupBy("window_start", "category")
            .agg(F.sum("rev").cast("double").alias("revenue"), F.sum("n").alias("orders"))
            .select("window_start", (F.col("window_start") + length).alias("window_end"),
                    "category", "revenue", F.col("orders").cast("long")))


def spike_windows(orders: DataFrame, factor: float = 3.0) -> DataFrame:
    """Windows whose category revenue exceeds ``factor`` times that category's mean window."""
    per = window_revenue(orders).filter(F.col("revenue").isNotNull())
    base = per.groupBy(F.col("category").alias("bcat")).agg(
        F.avg(F.col("revenue").try_cast(DEC)).cast("double").alias("baseline"))
    j = per.join(base, per.category.eqNullSafe(base.bcat))
    return (j.filter((F.col("baseline") > 0) & (F.col("revenue") > factor * F.col("baseline")))
            .select("window_start", "category", "revenue", "baseline",
                    (F.col("revenue") / F.col("baseline")).alias("ratio")))


def trend_slope(orders: DataFrame) -> DataFrame:
    """Least-squares line of hourly revenue per canonical category over the whole span.

    Hours without orders count as zero revenue; sums over the hour index use
    closed forms, so only hours with orders are materialized.
    """
    hour_us = 3_600_000_000
    hr = F.expr(f"floor(unix_micros(timestamp) / {hour_us})")
    lo, hi = orders.agg(F.min(hr), F.max(hr)).first()
    spark = orders.sparkSession
    if lo is None:
        return spark.createDataFrame([], "category string, hours int, slope double, "
                                         "intercept double, mean_revenue double")
    hours = hi - lo + 1
    sums = (orders.filter(F.col("category").isin(*CATEGORIES))
            .groupBy("category", (hr - F.lit(lo)).alias("h"))
            .agg(F.sum(_dec()).alias("y"))
            .groupBy("category").agg(F.sum("y").cast("double").alias("sy"),
                                     F.sum(F.col("h").cast("decimal(20,0)") * F.col("y"))
                                     .cast("double").alias("shy")))
    cats = spark.createDataFrame([(c,) for c in CATEGORIES], "category string")
    n = float(hours)
    sh, shh = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    den = n * shh - sh * sh
    sy = F.coalesce(F.col("sy"), F.lit(0.0))
    shy = F.coalesce(F.col("shy"), F.lit(0.0))
    slope = (n * shy - sh * sy) / den if den else F.lit(None).cast("double")
    return cats.join(sums, "category", "left").select(
        "category", F.lit(hours).cast("int").alias("hours"), slope.alias("slope"),
        (sy / n - F.coalesce(slope, F.lit(0.0)) * sh / n).alias("intercept"),
        (sy / n).alias("mean_revenue"))

