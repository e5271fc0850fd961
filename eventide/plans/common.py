"""Shared inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import events
from eventide.sources.feeds import read_table


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_feed")


def view_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_feed")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def orders(spark: SparkSession, data_dir: str, with_record_time: bool = False) -> DataFrame:
    return events.orders(order_feed(spark, data_dir), with_record_time)


def activity(spark: SparkSession, data_dir: str, with_record_time: bool = False) -> DataFrame:
    return events.activity(activity_feed(spark, data_dir), with_record_time)


def views(spark: SparkSession, data_dir: str, with_record_time: bool = False) -> DataFrame:
    return events.views(view_feed(spark, data_dir), with_record_time)


# DuckDB SQL decoding the feeds by the same rules as the Spark
# decoders, as common table expressions. Times come out as UTC wall time.
def _decoded_sql(table: str, fields: list[str], numeric: tuple[str, ...] = ()) -> str:
    cols = []
    for f in fields:
        if f in numeric:
            cols.append(f"CASE WHEN is_object AND json_type(jtxt, '$.{f}') IN ('DOUBLE', 'BIGINT', "
                        f"'UBIGINT', 'HUGEINT') THEN CAST(json_extract(jtxt, '$.{f}') AS DOUBLE) "
                        f"END AS {f}")
        else:
            cols.append(f"CASE WHEN is_object THEN json_extract_string(jtxt, '$.{f}') END AS {f}")
    ts = ("CASE WHEN NOT is_object THEN NULL "
          "WHEN json_type(jtxt, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN "
          "timezone('UTC', to_timestamp(CAST(json_extract(jtxt, '$.timestamp') AS BIGINT))) "
          "WHEN json_type(jtxt, '$.timestamp') = 'VARCHAR' THEN CASE "
          "WHEN regexp_matches(trim(json_extract_string(jtxt, '$.timestamp')), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
          "THEN timezone('UTC', try_cast(trim(json_extract_string(jtxt, '$.timestamp')) AS TIMESTAMPTZ)) "
          "ELSE try_cast(trim(json_extract_string(jtxt, '$.timestamp')) AS TIMESTAMP) END "
          "END AS \"timestamp\"")
    return (f"{table}_text AS (SELECT \"partition\", \"offset\", timezone('UTC', \"timestamp\") AS record_time, "
            f"value, try(decode(value)) AS txt FROM {table}), "
            f"{table}_obj AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) "
            f"AS is_object FROM {table}_text), "
            f"{table}_json AS (SELECT *, CASE WHEN is_object THEN txt END AS jtxt FROM {table}_obj), "
            f"{table}_decoded AS (SELECT \"partition\", \"offset\", record_time, value, txt, is_object, "
            f"{', '.join(cols)}, {ts} FROM {table}_json)")


DECODED_FEEDS_SQL = "WITH " + ", ".join([
    _decoded_sql("order_feed", ["order_id", "user_id", "product_id", "category", "amount",
                                "payment_method"], numeric=("amount",)),
    _decoded_sql("activity_feed", ["event_id", "user_id", "session_id", "event_type", "device",
                                   "location"]),
    _decoded_sql("view_feed", ["view_id", "user_id", "product_id", "category", "device",
                               "referrer"]),
    "orders_t AS (SELECT * FROM order_feed_decoded WHERE \"timestamp\" IS NOT NULL)",
    "activity_t AS (SELECT * FROM activity_feed_decoded WHERE \"timestamp\" IS NOT NULL)",
    "views_t AS (SELECT * FROM view_feed_decoded WHERE \"timestamp\" IS NOT NULL)",
])
