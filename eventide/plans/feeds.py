"""Decoding, quarantine, publishing and data-quality queries over the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode_payload, encode_record
from eventide.operators import events, quality
from eventide.operators.ranking import bounded_broadcast
from eventide.operators.views import catalog_text_ids
from eventide.plans import common
from eventide.session import new_run_dir
from eventide.streaming.publish import OUTLETS, publish_to_folder
from eventide.streaming.sinks import write_table


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record decoded against the order schema, keyed by partition and offset."""
    return events.decode_orders(common.order_feed(spark, data_dir))


def activity_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity record decoded against the activity schema."""
    return events.decode_activity(common.activity_feed(spark, data_dir))


def product_view_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product-view record decoded against the view schema."""
    return events.decode_views(common.view_feed(spark, data_dir))


def _bad_messages(spark, feed, schema, label) -> DataFrame:
    bad = quality.quarantine(events.with_status(feed, schema))
    path = new_run_dir(spark, label)
    write_table(bad, path)
    return spark.read.parquet(path)


def order_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that cannot reach the revenue summary, written to a quarantine table."""
    return _bad_messages(spark, common.order_feed(spark, data_dir), schemas.ORDER,
                         "order_quarantine")


def activity_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records that cannot reach the activity summary, written to a quarantine table."""
    return _bad_messages(spark, common.activity_feed(spark, data_dir), schemas.ACTIVITY,
                         "activity_quarantine")


def _publish(spark, decoded, id_col, schema, label) -> DataFrame:
    fields = [f.name for f in schema.fields]
    messages = decoded.filter(F.col(id_col).isNotNull()).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        encode_record(*fields).alias("value"))
    path = new_run_dir(spark, label)
    publish_to_folder(messages, path, topic=label)
    return (spark.read.parquet(path)
            .select("source_partition", "source_offset", F.col("value").cast("string")))


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders re-published as canonical JSON messages (no key)."""
    return _publish(spark, events.decode_orders(common.order_feed(spark, data_dir)),
                    "order_id", schemas.ORDER, "orders")


def activity_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded activity events re-published as canonical JSON messages."""
    return _publish(spark, events.decode_activity(common.activity_feed(spark, data_dir)),
                    "event_id", schemas.ACTIVITY, "userActivity")


def product_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded product views re-published as canonical JSON messages."""
    return _publish(spark, events.decode_views(common.view_feed(spark, data_dir)),
                    "view_id", schemas.PRODUCT_VIEW, "productViews")


def order_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly data-quality counts of the order feed."""
    rows = events.with_status(common.order_feed(spark, data_dir), schemas.ORDER)
    cat = F.col("category")
    return quality.hourly_quality(rows, "order_id", {
        "null_amount": F.col("amount").isNull(),
        "non_positive_amount": F.col("amount") <= 0,
        "unknown_category": cat.isNull() | ~cat.isin(*schemas.CATEGORIES)})


def activity_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly data-quality counts of the activity feed."""
    rows = events.with_status(common.activity_feed(spark, data_dir), schemas.ACTIVITY)
    et = F.col("event_type")
    return quality.hourly_quality(rows, "event_id", {
        "null_user": F.col("user_id").isNull(),
        "null_session": F.col("session_id").isNull(),
        "unknown_event_type": et.isNull() | ~et.isin(*schemas.EVENT_TYPES)})


def view_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly data-quality counts of the product-view feed, products checked against the catalog."""
    rows = events.with_status(common.view_feed(spark, data_dir), schemas.PRODUCT_VIEW)
    cat = bounded_broadcast(catalog_text_ids(common.products(spark, data_dir)).select("pid"))
    rows = rows.join(cat.withColumn("known", F.lit(True)), rows.product_id == cat.pid, "left")
    return quality.hourly_quality(rows, "view_id", {
        "unknown_product": F.col("known").isNull(),
        "null_referrer": F.col("referrer").isNull()})


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per feed and band of broker delay (record time minus event time)."""
    return quality.arrival_delays({
        "orders": common.orders(spark, data_dir, with_record_time=True),
        "activity": common.activity(spark, data_dir, with_record_time=True),
        "views": common.views(spark, data_dir, with_record_time=True)})


def watermark_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events recorded within candidate watermark delays after their window closes."""
    return quality.watermark_coverage({
        "orders": common.orders(spark, data_dir, with_record_time=True),
        "activity": common.activity(spark, data_dir, with_record_time=True)})


def _decoded_with_value(feed, schema):
    src = feed.withColumnRenamed("timestamp", "record_time")
    return decode_payload(src, schema, keep=("partition", "offset", "record_time", "value"))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by more than one record."""
    rows = _decoded_with_value(common.order_feed(spark, data_dir), schemas.ORDER)
    return quality.copies(rows, "order_id")


def duplicate_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity event ids carried by more than one record."""
    rows = _decoded_with_value(common.activity_feed(spark, data_dir), schemas.ACTIVITY)
    return quality.copies(rows, "event_id")


def category_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose product is unknown to the catalog or whose category differs from it."""
    decoded = events.decode_orders(common.order_feed(spark, data_dir))
    decoded = decoded.filter(F.col("order_id").isNotNull())
    cat = bounded_broadcast(catalog_text_ids(common.products(spark, data_dir)))
    j = decoded.join(cat, decoded.product_id == cat.pid, "left")
    issue = (F.when(F.col("pid").isNull(), F.lit("unknown_product"))
             .when(~F.col("category").eqNullSafe(F.col("catalog_category")),
                   F.lit("category_differs")))
    return (j.select("partition", "offset", "order_id", "product_id", "category",
                     "catalog_category", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def payload_schema_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types that producers really send to each topic, and the values that decoding loses."""
    feeds = (common.order_feed(spark, data_dir), common.activity_feed(spark, data_dir), common.view_feed(spark, data_dir))
    parts = [quality.sent_fields(feed, outlet.schema).select(F.lit(outlet.topic).alias("topic"), "*")
             for feed, outlet in zip(feeds, OUTLETS, strict=True)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def first_copies(events_df: DataFrame, id_col: str) -> DataFrame:
    """Keep one record per non-null id: earliest record time, then partition, then offset.

    One aggregate does it: the minimum of (record_time, partition, offset,
    rest of the row) per id carries the whole winning row, and it combines
    map-side, so a heavily resent id never gathers in one task. Each record
    with a null id is a group of its own, so all of them are kept.
    """
    order = ["record_time", "partition", "offset"]
    cols = events_df.columns
    row = F.struct(*order, *[c for c in cols if c not in order])
    alone = F.col(id_col).isNull()
    agg = events_df.groupBy(F.col(id_col).alias("_id"),
                            F.when(alone, F.col("partition")).alias("_p"),
                            F.when(alone, F.col("offset")).alias("_o")).agg(F.min(row).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


# The same results in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common. ------------------------

_REASON = ("CASE WHEN value IS NULL OR regexp_matches(coalesce(txt, ''), '^\\s*$') THEN 'no_payload' "
           "WHEN NOT is_object THEN 'malformed' ELSE 'no_event_time' END")

ORDER_DECODE_SQL = """SELECT "partition", "offset", order_id, user_id, product_id, category, amount,
       payment_method, "timestamp" FROM order_feed_decoded"""

ACTIVITY_DECODE_SQL = """SELECT "partition", "offset", event_id, user_id, session_id, event_type,
       device, location, "timestamp" FROM activity_feed_decoded"""

PRODUCT_VIEW_DECODE_SQL = """SELECT "partition", "offset", view_id, user_id, product_id, category,
       device, referrer, "timestamp" FROM view_feed_decoded"""

ORDER_BAD_MESSAGES_SQL = f"""SELECT "partition", "offset", record_time, {_REASON} AS reason,
       txt AS payload FROM order_feed_decoded WHERE "timestamp" IS NULL"""

ACTIVITY_BAD_MESSAGES_SQL = f"""SELECT "partition", "offset", record_time, {_REASON} AS reason,
       txt AS payload FROM activity_feed_decoded WHERE "timestamp" IS NULL"""


def _quality_sql(table: str, id_col: str, checks: dict[str, str], extra_cte: str = "") -> str:
    cols = ",\n       ".join(f"count(*) FILTER (WHERE is_object AND ({cond})) AS {name}"
                            for name, cond in checks.items())
    return f"""{extra_cte}SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE NOT is_object) AS bad_payload,
       count(*) FILTER (WHERE is_object AND "timestamp" IS NULL) AS no_event_time,
       {cols},
       count(*) FILTER (WHERE {id_col} IS NOT NULL AND rn > 1) AS resent
FROM (SELECT *, row_number() OVER (PARTITION BY {id_col}
                                   ORDER BY record_time, "partition", "offset") AS rn
      FROM {table}_decoded) GROUP BY 1"""


ORDER_FEED_QUALITY_SQL = _quality_sql("order_feed", "order_id", {
    "null_amount": "amount IS NULL", "non_positive_amount": "amount <= 0",
    "unknown_category": "category IS NULL OR category NOT IN "
                        "('Electronics', 'Clothing', 'Groceries', 'Books', 'Beauty')"})

ACTIVITY_FEED_QUALITY_SQL = _quality_sql("activity_feed", "event_id", {
    "null_user": "user_id IS NULL", "null_session": "session_id IS NULL",
    "unknown_event_type": "event_type IS NULL OR event_type NOT IN "
                          "('login', 'search', 'add_to_cart', 'checkout', 'logout')"})

VIEW_FEED_QUALITY_SQL = _quality_sql("view_feed", "view_id", {
    "unknown_product": "product_id IS NULL OR product_id NOT IN "
                       "(SELECT CAST(product_id AS VARCHAR) FROM products)",
    "null_referrer": "referrer IS NULL"})

ARRIVAL_DELAY_PROFILE_SQL = """SELECT feed, CASE WHEN d < 0 THEN 'negative'
         WHEN d < 10000000 THEN 'under_10s' WHEN d < 120000000 THEN '10s_to_2m'
         WHEN d < 600000000 THEN '2m_to_10m' WHEN d < 3600000000 THEN '10m_to_1h'
         WHEN d < 21600000000 THEN '1h_to_6h' ELSE '6h_or_more' END AS band,
       count(*) AS records, CAST(trunc(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT 'orders' AS feed, epoch_us(record_time) - epoch_us("timestamp") AS d FROM orders_t
      UNION ALL SELECT 'activity', epoch_us(record_time) - epoch_us("timestamp") FROM activity_t
      UNION ALL SELECT 'views', epoch_us(record_time) - epoch_us("timestamp") FROM views_t)
GROUP BY 1, 2"""

WATERMARK_COVERAGE_SQL = """SELECT feed, CAST(delay_minutes AS INTEGER) AS delay_minutes,
       count(*) AS events,
       count(*) FILTER (WHERE record_time < we + to_minutes(delay_minutes)) AS on_time,
       count(*) FILTER (WHERE record_time < we + to_minutes(delay_minutes)) / count(*) AS share
FROM (SELECT 'orders' AS feed, record_time,
             time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS we FROM orders_t
      UNION ALL SELECT 'activity', record_time,
             time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE FROM activity_t),
     (VALUES (0), (2), (5), (10), (30), (60)) AS d(delay_minutes)
GROUP BY 1, 2"""

DUPLICATE_ORDERS_SQL = """SELECT order_id, count(*) AS copies, count(DISTINCT value) AS distinct_payloads,
       min(record_time) AS first_record_time, max(record_time) AS last_record_time
FROM order_feed_decoded WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

DUPLICATE_ACTIVITY_EVENTS_SQL = """SELECT event_id, count(*) AS copies,
       count(DISTINCT value) AS distinct_payloads,
       min(record_time) AS first_record_time, max(record_time) AS last_record_time
FROM activity_feed_decoded WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2"""

CATEGORY_MISMATCH_ORDERS_SQL = """SELECT * FROM (
  SELECT o."partition", o."offset", o.order_id, o.product_id, o.category,
         p.category AS catalog_category,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN o.category IS DISTINCT FROM p.category THEN 'category_differs' END AS issue
  FROM order_feed_decoded o LEFT JOIN products p ON o.product_id = CAST(p.product_id AS VARCHAR)
  WHERE o.order_id IS NOT NULL) WHERE issue IS NOT NULL"""


def _sent_fields_sql(topic: str, table: str, names: list[str]) -> str:
    kept = " ".join(f"WHEN '{name}' THEN \"{name}\" IS NOT NULL" for name in names)
    return f"""SELECT '{topic}' AS topic, field, json_type, count(*) AS records,
       count(*) FILTER (WHERE json_type <> 'null' AND NOT kept) AS lost,
       min(record_time) AS first_seen, max(record_time) AS last_seen
FROM (SELECT record_time, field, CASE field {kept} ELSE false END AS kept,
             CASE json_type(txt, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
      FROM (SELECT *, unnest(json_keys(txt)) AS field FROM {table}_decoded WHERE is_object)) GROUP BY ALL"""


PAYLOAD_SCHEMA_WATCH_SQL = "\nUNION ALL\n".join(
    _sent_fields_sql(outlet.topic, table, outlet.schema.names)
    for table, outlet in zip(("order_feed", "activity_feed", "view_feed"), OUTLETS, strict=True))
