"""Product-view analytics over the view feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import views
from eventide.plans import common


def product_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct viewers per 5-minute window, category and device."""
    return views.view_summary(common.views(spark, data_dir))


def view_to_order_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product: views, orders and the share of viewers who bought."""
    return views.view_to_order_daily(common.views(spark, data_dir),
                                     common.orders(spark, data_dir))


def top_referrer_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five referrer sources bringing the most views each day, ties kept."""
    return views.top_referrers_daily(common.views(spark, data_dir))


def top_viewed_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed products each day with their catalog category."""
    return views.top_viewed_daily(common.views(spark, data_dir),
                                  common.products(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often viewed by the same people, for the page of each catalog product."""
    return views.also_viewed(common.views(spark, data_dir), common.products(spark, data_dir))


# The same results in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common. ------------------------

_W5 = "time_bucket(INTERVAL 5 MINUTE, \"timestamp\")"

PRODUCT_VIEW_SUMMARY_SQL = f"""SELECT {_W5} AS window_start, {_W5} + INTERVAL 5 MINUTE AS window_end,
       category, device, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM views_t GROUP BY 1, 2, 3, 4"""

VIEW_TO_ORDER_CONVERSION_DAILY_SQL = """WITH v AS (SELECT CAST("timestamp" AS DATE) AS day, product_id, user_id
            FROM views_t WHERE product_id IS NOT NULL),
     o AS (SELECT CAST("timestamp" AS DATE) AS day, product_id, user_id
           FROM orders_t WHERE product_id IS NOT NULL),
     vc AS (SELECT day, product_id, count(*) AS views, count(DISTINCT user_id) AS viewers
            FROM v GROUP BY 1, 2),
     oc AS (SELECT day, product_id, count(*) AS orders FROM o GROUP BY 1, 2),
     cv AS (SELECT day, product_id, count(*) AS converted FROM (
              SELECT DISTINCT day, product_id, user_id FROM v WHERE user_id IS NOT NULL
              INTERSECT SELECT DISTINCT day, product_id, user_id FROM o WHERE user_id IS NOT NULL)
            GROUP BY 1, 2),
     k AS (SELECT day, product_id FROM vc UNION SELECT day, product_id FROM oc)
SELECT k.day, k.product_id, coalesce(vc.views, 0) AS views, coalesce(oc.orders, 0) AS orders,
       coalesce(vc.viewers, 0) AS viewers, coalesce(cv.converted, 0) AS converted,
       CASE WHEN coalesce(vc.viewers, 0) > 0 THEN coalesce(cv.converted, 0) / vc.viewers END
         AS conversion
FROM k LEFT JOIN vc USING (day, product_id) LEFT JOIN oc USING (day, product_id)
LEFT JOIN cv USING (day, product_id)"""

TOP_REFERRER_HOSTS_DAILY_SQL = """SELECT day, CAST(rank AS INTEGER) AS rank, source, views, viewers FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY views DESC) AS rank FROM (
    SELECT CAST("timestamp" AS DATE) AS day,
           CASE WHEN referrer IS NULL THEN 'direct'
                WHEN strpos(referrer, '://') > 0 THEN
                  lower(regexp_extract(substr(referrer, strpos(referrer, '://') + 3), '^[^/?#]*', 0))
                ELSE 'other' END AS source,
           count(*) AS views, count(DISTINCT user_id) AS viewers
    FROM views_t GROUP BY 1, 2))
WHERE rank <= 5"""

TOP_VIEWED_PRODUCTS_DAILY_SQL = """SELECT t.day, CAST(t.rank AS INTEGER) AS rank, t.product_id,
       p.category AS catalog_category, t.views FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY views DESC) AS rank FROM (
    SELECT CAST("timestamp" AS DATE) AS day, product_id, count(*) AS views
    FROM views_t WHERE product_id IS NOT NULL GROUP BY 1, 2)) t
LEFT JOIN products p ON t.product_id = CAST(p.product_id AS VARCHAR)
WHERE t.rank <= 10"""

ALSO_VIEWED_PRODUCTS_SQL = """WITH seen AS (SELECT DISTINCT v.user_id, p.product_id
              FROM views_t v JOIN products p ON v.product_id = CAST(p.product_id AS VARCHAR)
              WHERE v.user_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS viewers FROM seen GROUP BY 1),
     pairs AS (SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS common_viewers
               FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
     alike AS (SELECT pairs.*, common_viewers / (x.viewers + y.viewers - common_viewers) AS similarity
               FROM pairs JOIN n x ON x.product_id = pairs.product_id
               JOIN n y ON y.product_id = pairs.similar_product_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, similar_product_id, common_viewers, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id) AS rank FROM alike)
WHERE rank <= 10"""
