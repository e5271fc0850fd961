"""Jobs over single orders: attribution, the clean order table and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import schemas
from eventide.operators.attribution import attribute_orders
from eventide.operators.cleaning import route_orders
from eventide.operators.recommendations import baskets, fit_preferences, hit_rates, purchases, recommend
from eventide.plans import common
from eventide.session import materialize, new_run_dir


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each order came from: referrer of the buyer's latest view, device and place of their latest activity."""
    return attribute_orders(common.orders(spark, data_dir), common.views(spark, data_dir, with_record_time=True),
                            common.activity(spark, data_dir, with_record_time=True))


def clean_orders(spark: SparkSession, data_dir: str, clean: str, rejects: str) -> None:
    """Write the clean order table and the table of all other records with their reasons."""
    routed = materialize(route_orders(common.order_feed(spark, data_dir), common.products(spark, data_dir)))
    routed.where("reason is null").select(*schemas.ORDER.names).write.mode("overwrite").parquet(clean)
    (routed.where("reason is not null").select("partition", "offset", "record_time", "value", "order_id", "reason")
     .write.mode("overwrite").parquet(rejects))


def order_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean order table: each order once, with catalog category, canonical payment method and repaired amount."""
    folder = new_run_dir(spark, "order-cleaning")
    clean_orders(spark, data_dir, f"{folder}/clean", f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/clean")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each buyer that they have not ordered yet (see ``recommendation_hit_rates``)."""
    products = common.products(spark, data_dir)
    held = materialize(baskets(purchases(common.orders(spark, data_dir), products)))
    return recommend(held, fit_preferences(held, products))


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often recommendations hold a buyer's held-out last product, beside those of plain popularity."""
    products = common.products(spark, data_dir)
    return hit_rates(materialize(purchases(common.orders(spark, data_dir), products)), products)


# The same results in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common. ------------------------

_LATEST = """SELECT o."partition", o."offset", {columns} FROM orders_t o JOIN {feed} f ON f.user_id = o.user_id AND f."timestamp" <= o."timestamp"
     QUALIFY row_number() OVER (PARTITION BY o."partition", o."offset"
                                ORDER BY f."timestamp" DESC, f.record_time DESC, f."partition" DESC, f."offset" DESC) = 1"""
_SOURCE = """CASE WHEN f.referrer IS NULL THEN 'direct' WHEN contains(f.referrer, '://')
     THEN lower(regexp_extract(substr(f.referrer, instr(f.referrer, '://') + 3), '^[^/?#]*')) ELSE 'other' END AS source"""
ORDER_ATTRIBUTION_SQL = f"""WITH seen AS ({_LATEST.format(feed="views_t", columns='f."timestamp" AS view_time, ' + _SOURCE)}),
     acted AS ({_LATEST.format(feed="activity_t", columns='f."timestamp" AS activity_time, f.device, f.location')})
SELECT o."partition", o."offset", order_id, o."timestamp" AS order_time, amount, view_time, source, activity_time, device, location
FROM orders_t o LEFT JOIN seen USING ("partition", "offset") LEFT JOIN acted USING ("partition", "offset")"""


def _canonical_sql(column: str, values: tuple[str, ...]) -> str:
    return "CASE lower(trim({0}, ' ')) {1} END".format(column, " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values))


ORDER_CLEANING_SQL = f"""WITH firsts AS (SELECT * FROM order_feed_decoded WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_time, "partition", "offset") = 1)
SELECT order_id, user_id, f.product_id, coalesce(p.category, {_canonical_sql("f.category", schemas.CATEGORIES)}) AS category,
       coalesce(amount, CASE WHEN regexp_full_match(json_extract_string(txt, '$.amount'), '-?[0-9]+([.][0-9]+)?')
                             THEN CAST(json_extract_string(txt, '$.amount') AS DOUBLE) END) AS amount,
       {_canonical_sql("payment_method", schemas.PAYMENT_METHODS)} AS payment_method, "timestamp"
FROM firsts f LEFT JOIN products p ON CAST(p.product_id AS VARCHAR) = f.product_id"""
