"""Windowed summaries: order revenue, user activity and product views, and whole visits.

The same functions serve a batch backfill and a streaming job: pass a
watermark delay to make the aggregate incremental and let late windows close.
Windows are epoch-aligned and half-open; rows without an event time leave the
aggregate; null dimensions form their own groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timeline import whole_seconds

WINDOW = "5 minutes"
ORDER_WATERMARK = "10 minutes"
ACTIVITY_WATERMARK = "2 minutes"
VIEW_WATERMARK = "10 minutes"
VISIT_GAP = "30 minutes"


def exact_sum(col: str | Column) -> Column:
    """Sum of non-null amounts (null when there are none), as a double.

    Amounts are added as decimals and rounded once at the end, so the total
    does not depend on how rows are spread over partitions or batches.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.try_cast("decimal(38,6)")).cast("double")


def _windowed(events: DataFrame, keys: tuple[str, ...], aggs: list[Column],
              size: str, watermark: str | None) -> DataFrame:
    if watermark:
        events = events.withWatermark("timestamp", watermark)
    return (events.filter(F.col("timestamp").isNotNull())
            .groupBy(F.window("timestamp", size).alias("window"), *keys)
            .agg(*aggs))


def order_summary(orders: DataFrame, size: str = WINDOW,
                  watermark: str | None = None) -> DataFrame:
    """Revenue and order count per window, category and payment method."""
    agg = _windowed(orders, ("category", "payment_method"),
                    [exact_sum("amount").alias("total_revenue"),
                     F.count(F.lit(1)).alias("order_count")], size, watermark)
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      "category", "payment_method", "total_revenue", "order_count")


def activity_summary(events: DataFrame, size: str = WINDOW,
                     watermark: str | None = None) -> DataFrame:
    """Event count and first/last event time per window, user, device, location.

    ``session_duration_seconds`` floors each bound to whole epoch seconds
    before subtracting (10:00:00.9 to 10:00:01.1 gives 1).
    """
    agg = _windowed(events, ("user_id", "device", "location"),
                    [F.count(F.lit(1)).alias("event_count"),
                     F.min("timestamp").alias("session_start"),
                     F.max("timestamp").alias("session_end")], size, watermark)
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      "user_id", "device", "location", "event_count",
                      "session_start", "session_end",
                      (whole_seconds("session_end") - whole_seconds("session_start"))
                      .alias("session_duration_seconds"))


def view_counts(views: DataFrame, size: str = WINDOW, watermark: str | None = None) -> DataFrame:
    """Product views per window, category and device."""
    agg = _windowed(views, ("category", "device"), [F.count(F.lit(1)).alias("views")], size, watermark)
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "category", "device", "views")


def ended_visits(events: DataFrame, size: str = VISIT_GAP, watermark: str | None = None) -> DataFrame:
    """One row per visit: events of one session id, each less than ``size`` after the one before.

    As a stream in append mode a visit comes out once, when the watermark has passed its last
    event by ``size``, and its state is released. Events without a session id belong to no visit but
    move the watermark.
    """
    if watermark:
        events = events.withWatermark("timestamp", watermark)
    # One condition on both columns: on the session id alone it would be applied before the watermark.
    events = events.filter(F.when(F.col("timestamp").isNotNull(), F.col("session_id")).isNotNull())
    # Session windows join events exactly one gap apart, so the gap is a microsecond shorter.
    visit = F.session_window("timestamp", f"{size} -1 microseconds")
    agg = events.groupBy(visit.alias("visit"), "session_id").agg(
        F.min("user_id").alias("user_id"), F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "checkout").alias("checkouts"),
        F.count_if(F.col("event_type") == "logout").alias("logouts"))
    return agg.select("session_id", "user_id", "first_event", "last_event",
                      (whole_seconds("last_event") - whole_seconds("first_event")).alias("duration_seconds"),
                      "events", (F.col("checkouts") > 0).alias("reached_checkout"),
                      (F.col("logouts") > 0).alias("logged_out"))


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
