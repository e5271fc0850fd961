"""Batch backfills of the two windowed summaries, and their de-duplicated variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.summaries import activity_summary, order_summary
from eventide.plans import common
from eventide.plans.feeds import first_copies
from eventide.session import new_run_dir
from eventide.streaming.sinks import write_table


def backfill(spark: SparkSession, summary: DataFrame, target: str | None,
             label: str) -> DataFrame:
    """Write a summary as a table, replacing an earlier backfill, and read it back."""
    path = target or new_run_dir(spark, label)
    write_table(summary, path, mode="overwrite")
    return spark.read.parquet(path)


def order_summary_backfill(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Revenue and order count per 5-minute window, category and payment method, over the whole feed."""
    return backfill(spark, order_summary(common.orders(spark, data_dir)), target,
                    "order_summary_backfill")


def activity_summary_backfill(spark: SparkSession, data_dir: str,
                              target: str | None = None) -> DataFrame:
    """Events and first/last time per 5-minute window, user, device and location, over the whole feed."""
    return backfill(spark, activity_summary(common.activity(spark, data_dir)), target,
                    "activity_summary_backfill")


def order_dedup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order summary counting each resent order once (earliest record wins)."""
    rows = first_copies(common.orders(spark, data_dir, with_record_time=True), "order_id")
    return order_summary(rows)


def activity_dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity summary counting each resent event once (earliest record wins)."""
    rows = first_copies(common.activity(spark, data_dir, with_record_time=True), "event_id")
    return activity_summary(rows)


# The same results in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common. ------------------------

_ORDER_SUMMARY = """SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       category, payment_method,
       CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue,
       count(*) AS order_count
FROM {src} GROUP BY 1, 2, 3, 4"""

_ACTIVITY_SUMMARY = """SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       user_id, device, location, count(*) AS event_count,
       min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(floor(epoch_us(max("timestamp")) / 1000000.0)
            - floor(epoch_us(min("timestamp")) / 1000000.0) AS BIGINT) AS session_duration_seconds
FROM {src} GROUP BY 1, 2, 3, 4, 5"""

_FIRST_COPIES = """(SELECT * FROM (SELECT *, row_number() OVER (
     PARTITION BY {id} ORDER BY record_time, "partition", "offset") AS rn FROM {src})
   WHERE {id} IS NULL OR rn = 1)"""

ORDER_SUMMARY_BACKFILL_SQL = _ORDER_SUMMARY.format(src="orders_t")
ACTIVITY_SUMMARY_BACKFILL_SQL = _ACTIVITY_SUMMARY.format(src="activity_t")
ORDER_DEDUP_REVENUE_SQL = _ORDER_SUMMARY.format(
    src=_FIRST_COPIES.format(id="order_id", src="orders_t"))
ACTIVITY_DEDUP_SUMMARY_SQL = _ACTIVITY_SUMMARY.format(
    src=_FIRST_COPIES.format(id="event_id", src="activity_t"))
