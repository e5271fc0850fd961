"""Order and revenue analytics over the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import revenue
from eventide.plans import common


def revenue_by_category_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per UTC hour and category."""
    return revenue.by_category_hourly(common.orders(spark, data_dir))


def revenue_by_payment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per UTC day and payment method."""
    return revenue.by_payment_daily(common.orders(spark, data_dir))


def payment_method_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's share of the day's revenue."""
    return revenue.payment_share_daily(common.orders(spark, data_dir))


def category_payment_pivot_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per category, one column per payment method."""
    return revenue.payment_pivot_daily(common.orders(spark, data_dir))


def revenue_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with category and overall subtotals."""
    return revenue.rollup_daily(common.orders(spark, data_dir))


def category_rank_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories by revenue per hour, ties kept."""
    return revenue.category_rank_hourly(common.orders(spark, data_dir))


def revenue_window_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue per 5-minute window against the preceding window."""
    return revenue.window_growth(common.orders(spark, data_dir))


def cumulative_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily revenue per category, window by window."""
    return revenue.cumulative_daily(common.orders(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest order amount per day and category."""
    return revenue.average_order_value(common.orders(spark, data_dir))


def peak_order_minute_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest minute of each day."""
    return revenue.peak_minute_daily(common.orders(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with the highest total spend, ties kept."""
    return revenue.top_spenders(common.orders(spark, data_dir))


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user orders, revenue, first/last order and active days."""
    return revenue.user_totals(common.orders(spark, data_dir))


def distinct_buyers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers per 5-minute window."""
    return revenue.buyers_per_window(common.orders(spark, data_dir))


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per hour and category."""
    return revenue.approx_buyers_hourly(common.orders(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per category."""
    return revenue.amount_quantiles(common.orders(spark, data_dir))


def order_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per category and amount band."""
    return revenue.amount_histogram(common.orders(spark, data_dir))


def new_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time and returning buyers per day."""
    return revenue.new_buyers_daily(common.orders(spark, data_dir))


def buyer_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer cohorts by first order day and their later active days."""
    return revenue.retention_daily(common.orders(spark, data_dir))


def category_pair_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users buying in both categories of each pair."""
    return revenue.category_pairs(common.orders(spark, data_dir))


def heavy_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each hour's orders from its busiest user."""
    return revenue.heavy_user_share(common.orders(spark, data_dir))


def sliding_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category in 15-minute windows sliding every 5 minutes."""
    return revenue.sliding_revenue(common.orders(spark, data_dir))


def revenue_spike_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where a category's revenue exceeds three times its mean window."""
    return revenue.spike_windows(common.orders(spark, data_dir))


def revenue_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares hourly revenue trend per canonical category."""
    return revenue.trend_slope(common.orders(spark, data_dir))


# The same results in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common. ------------------------

_REV = "CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE)"
_W5 = "time_bucket(INTERVAL 5 MINUTE, \"timestamp\")"

REVENUE_BY_CATEGORY_HOURLY_SQL = f"""SELECT date_trunc('hour', "timestamp") AS hour_start, category,
       {_REV} AS revenue, count(*) AS orders FROM orders_t GROUP BY 1, 2"""

REVENUE_BY_PAYMENT_DAILY_SQL = f"""SELECT CAST("timestamp" AS DATE) AS day, payment_method,
       {_REV} AS revenue, count(*) AS orders FROM orders_t GROUP BY 1, 2"""

PAYMENT_METHOD_SHARE_DAILY_SQL = """SELECT day, payment_method, CAST(rev AS DOUBLE) AS revenue,
       CAST(day_rev AS DOUBLE) AS day_revenue,
       CASE WHEN day_rev <> 0 THEN CAST(rev AS DOUBLE) / CAST(day_rev AS DOUBLE) END AS share
FROM (SELECT *, sum(rev) OVER (PARTITION BY day) AS day_rev FROM (
  SELECT CAST("timestamp" AS DATE) AS day, payment_method,
         sum(CAST(amount AS DECIMAL(38, 6))) AS rev
  FROM orders_t WHERE amount IS NOT NULL GROUP BY 1, 2))"""

CATEGORY_PAYMENT_PIVOT_DAILY_SQL = """SELECT CAST("timestamp" AS DATE) AS day, category,
  CAST(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE payment_method = 'card') AS DOUBLE) AS card,
  CAST(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE payment_method = 'wallet') AS DOUBLE) AS wallet,
  CAST(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE payment_method = 'cod') AS DOUBLE) AS cod,
  CAST(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (
       WHERE payment_method IS NULL OR payment_method NOT IN ('card', 'wallet', 'cod')) AS DOUBLE)
       AS other,
  count(*) AS orders
FROM orders_t GROUP BY 1, 2"""

REVENUE_ROLLUP_DAILY_SQL = f"""SELECT CAST(CASE GROUPING(day, category, payment_method)
         WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       day, category, payment_method, {_REV} AS revenue, count(*) AS orders
FROM (SELECT *, CAST("timestamp" AS DATE) AS day FROM orders_t)
GROUP BY ROLLUP (day, category, payment_method)"""

CATEGORY_RANK_HOURLY_SQL = f"""SELECT hour_start, CAST(rank AS INTEGER) AS rank, category, revenue,
       orders FROM (
  SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY revenue DESC) AS rank FROM (
    SELECT date_trunc('hour', "timestamp") AS hour_start, category, {_REV} AS revenue,
           count(*) AS orders FROM orders_t GROUP BY 1, 2) WHERE revenue IS NOT NULL)
WHERE rank <= 3"""

_WINDOW_REVENUE = f"""(SELECT {_W5} AS window_start, category, {_REV} AS revenue
   FROM orders_t GROUP BY 1, 2)"""

REVENUE_WINDOW_GROWTH_SQL = f"""SELECT c.window_start, c.category, c.revenue,
       p.revenue AS previous_revenue, c.revenue - p.revenue AS change
FROM {_WINDOW_REVENUE} c LEFT JOIN {_WINDOW_REVENUE} p
  ON p.window_start + INTERVAL 5 MINUTE = c.window_start
 AND p.category IS NOT DISTINCT FROM c.category"""

CUMULATIVE_REVENUE_DAILY_SQL = f"""SELECT window_start, category, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY category, CAST(window_start AS DATE)
                           ORDER BY window_start) AS DOUBLE) AS running_revenue
FROM (SELECT {_W5} AS window_start, category, sum(CAST(amount AS DECIMAL(38, 6))) AS rev
      FROM orders_t WHERE amount IS NOT NULL GROUP BY 1, 2)"""

AVERAGE_ORDER_VALUE_SQL = """SELECT CAST("timestamp" AS DATE) AS day, category, count(*) AS priced_orders,
       CAST(avg(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS average_amount,
       max(amount) AS max_amount
FROM orders_t WHERE amount IS NOT NULL GROUP BY 1, 2"""

PEAK_ORDER_MINUTE_DAILY_SQL = """SELECT day, arg_max(m, n * 1e15 - epoch_us(m) / 1e3) AS minute_start,
       max(n) AS orders, CAST(sum(n) AS BIGINT) AS day_orders FROM (
  SELECT CAST(date_trunc('minute', "timestamp") AS DATE) AS day,
         date_trunc('minute', "timestamp") AS m, count(*) AS n FROM orders_t GROUP BY 1, 2)
GROUP BY day"""

TOP_SPENDERS_SQL = f"""SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank, user_id, revenue, orders
  FROM (SELECT user_id, {_REV} AS revenue, count(*) AS orders FROM orders_t
        WHERE user_id IS NOT NULL GROUP BY 1) WHERE revenue IS NOT NULL)
WHERE rank <= 100"""

USER_ORDER_STATS_SQL = f"""SELECT user_id, count(*) AS orders, {_REV} AS revenue,
       min("timestamp") AS first_order, max("timestamp") AS last_order,
       CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS INTEGER) AS active_days
FROM orders_t WHERE user_id IS NOT NULL GROUP BY 1"""

DISTINCT_BUYERS_PER_WINDOW_SQL = f"""SELECT {_W5} AS window_start,
       {_W5} + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT user_id) AS buyers, count(*) AS orders FROM orders_t GROUP BY 1, 2"""

ORDER_AMOUNT_HISTOGRAM_SQL = f"""SELECT category, band, count(*) AS orders, {_REV} AS revenue FROM (
  SELECT *, CASE WHEN amount IS NULL THEN 'missing' WHEN amount < 0 THEN 'negative'
    WHEN amount < 10 THEN '0-10' WHEN amount < 25 THEN '10-25' WHEN amount < 50 THEN '25-50'
    WHEN amount < 100 THEN '50-100' WHEN amount < 250 THEN '100-250'
    WHEN amount < 500 THEN '250-500' WHEN amount < 1000 THEN '500-1000'
    WHEN amount < 5000 THEN '1000-5000' ELSE '5000+' END AS band FROM orders_t)
GROUP BY 1, 2"""

NEW_BUYERS_DAILY_SQL = """WITH firsts AS (SELECT user_id, CAST(min("timestamp") AS DATE) AS first_day
                FROM orders_t WHERE user_id IS NOT NULL GROUP BY 1),
     days AS (SELECT CAST("timestamp" AS DATE) AS day, count(DISTINCT user_id) AS buyers
              FROM orders_t WHERE user_id IS NOT NULL GROUP BY 1),
     news AS (SELECT first_day AS day, count(*) AS new_buyers FROM firsts GROUP BY 1)
SELECT d.day, coalesce(n.new_buyers, 0) AS new_buyers, d.buyers,
       d.buyers - coalesce(n.new_buyers, 0) AS returning
FROM days d LEFT JOIN news n USING (day)"""

BUYER_RETENTION_DAILY_SQL = """WITH firsts AS (SELECT user_id, CAST(min("timestamp") AS DATE) AS cohort_day
                FROM orders_t WHERE user_id IS NOT NULL GROUP BY 1),
     acts AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS active_day
              FROM orders_t WHERE user_id IS NOT NULL),
     sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_day, a.active_day, count(*) AS users, s.cohort_size
FROM acts a JOIN firsts f USING (user_id) JOIN sizes s USING (cohort_day)
GROUP BY f.cohort_day, a.active_day, s.cohort_size"""

CATEGORY_PAIR_BUYERS_SQL = """WITH uc AS (SELECT DISTINCT user_id, category FROM orders_t
            WHERE user_id IS NOT NULL
              AND category IN ('Electronics', 'Clothing', 'Groceries', 'Books', 'Beauty'))
SELECT a.category AS category_a, b.category AS category_b, count(*) AS users
FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.category < b.category
GROUP BY 1, 2"""

HEAVY_USER_SHARE_SQL = """WITH per AS (SELECT date_trunc('hour', "timestamp") AS hour_start, user_id,
                   count(*) AS n FROM orders_t GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start
                                             ORDER BY n DESC, user_id) AS rn
                FROM per WHERE user_id IS NOT NULL),
     tot AS (SELECT hour_start, sum(n) AS orders FROM per GROUP BY 1)
SELECT t.hour_start, r.user_id AS top_user, CAST(coalesce(r.n, 0) AS BIGINT) AS top_orders,
       CAST(t.orders AS BIGINT) AS orders, coalesce(r.n, 0) / t.orders AS order_share
FROM tot t LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (hour_start)"""

SLIDING_WINDOW_REVENUE_SQL = f"""SELECT ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end,
       category, {_REV} AS revenue, count(*) AS orders
FROM (SELECT *, {_W5} - to_minutes(k) AS ws FROM orders_t, (VALUES (0), (5), (10)) AS s(k))
GROUP BY 1, 2, 3"""

REVENUE_SPIKE_WINDOWS_SQL = f"""WITH w AS (SELECT * FROM {_WINDOW_REVENUE} WHERE revenue IS NOT NULL),
     b AS (SELECT category, CAST(avg(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS baseline
           FROM w GROUP BY 1)
SELECT w.window_start, w.category, w.revenue, b.baseline, w.revenue / b.baseline AS ratio
FROM w JOIN b ON w.category IS NOT DISTINCT FROM b.category
WHERE b.baseline > 0 AND w.revenue > 3 * b.baseline"""


REVENUE_TREND_SLOPE_SQL = """WITH span AS (
       SELECT min(date_trunc('hour', "timestamp")) AS h0,
              CAST(datediff('hour', min(date_trunc('hour', "timestamp")),
                            max(date_trunc('hour', "timestamp"))) + 1 AS DOUBLE) AS n
       FROM orders_t),
     per AS (SELECT category, datediff('hour', span.h0, date_trunc('hour', "timestamp")) AS h,
                    sum(CAST(amount AS DECIMAL(38, 6))) AS y
             FROM orders_t, span
             WHERE category IN ('Electronics', 'Clothing', 'Groceries', 'Books', 'Beauty')
             GROUP BY 1, 2),
     sums AS (SELECT category, CAST(sum(y) AS DOUBLE) AS sy,
                     CAST(sum(CAST(h AS DECIMAL(20, 0)) * y) AS DOUBLE) AS shy
              FROM per GROUP BY 1),
     cats(category) AS (VALUES ('Electronics'), ('Clothing'), ('Groceries'), ('Books'), ('Beauty')),
     k AS (SELECT c.category, span.n, span.n * (span.n - 1) / 2 AS sh,
                  (span.n - 1) * span.n * (2 * span.n - 1) / 6 AS shh,
                  coalesce(s.sy, 0.0) AS sy, coalesce(s.shy, 0.0) AS shy
           FROM cats c LEFT JOIN sums s USING (category), span)
SELECT category, CAST(n AS INTEGER) AS hours,
       (n * shy - sh * sy) / (n * shh - sh * sh) AS slope,
       sy / n - (n * shy - sh * sy) / (n * shh - sh * sh) * sh / n AS intercept,
       sy / n AS mean_revenue
FROM k"""
