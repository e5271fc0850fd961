"""As-of matching: for each row of one feed, the latest earlier row of others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeline import floor_to
from eventide.operators.views import referrer_source
from eventide.session import materialize

#: How rows at the same instant are ordered: the last one received wins.
RECEIVED = ("record_time", "partition", "offset")
SALTS = 1 << 16


def latest_before(rows: DataFrame, others: dict[str, DataFrame], key: str = "user_id", time: str = "timestamp",
                  slice_minutes: int = 10) -> DataFrame:
    """Add, for each of ``others``, a struct of its latest row with the same ``key`` at or before ``time``.

    Every row stays, with a null struct where nothing matches; a null key matches nothing. The
    structs hold all columns of the other feed but the key.

    Rows are cut into slices of time. Within a slice a running last value finds the match; what was
    latest before the slice comes from one row per key and slice. So no task sorts more of a busy
    key than one slice, or one row for each slice, however far back the match lies.
    """
    order = [time, *RECEIVED]
    parts = [rows.select(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(1).alias("kind"), F.struct(*rows.columns).alias("row"))]
    for name, other in others.items():
        held = F.struct(*order, *[c for c in other.columns if c not in (key, *order)])
        parts.append(other.where(F.col(key).isNotNull()).select(
            F.col(key).alias("key"), F.col(time).alias("at"), F.lit(0).alias("kind"), held.alias(name)))
    # Rows without a key match nothing; a salt keeps them from gathering in one group.
    salt = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    points = materialize(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
                         .withColumn("salt", salt).withColumn("slice", floor_to("at", slice_minutes * 60_000_000)))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (points.where("key is not null").groupBy("key", "slice")
               .agg(F.max("kind").alias("wanted"), *[F.max(name).alias(name) for name in others])
               .select("key", "slice", "wanted", *[F.max(name).over(earlier).alias(name) for name in others])
               .where("wanted = 1").drop("wanted"))
    # Carried rows have no time of their own and stand first in their slice; matches at the same instant
    # stand before the row that looks for them.
    upto = (Window.partitionBy("key", "salt", "slice")
            .orderBy("at", "kind", *[F.col(name) for name in others]).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = points.unionByName(carried.withColumn("kind", F.lit(0)), allowMissingColumns=True).select(
        "kind", "row", *[F.last(name, ignorenulls=True).over(upto).alias(name) for name in others])
    return found.where("kind = 1").select("row.*", *others)


def attribute_orders(orders: DataFrame, views: DataFrame, activity: DataFrame) -> DataFrame:
    """Each order with the source of the buyer's latest product view and the device and place of their latest activity."""
    seen = views.select("user_id", "timestamp", *RECEIVED, referrer_source(F.col("referrer")).alias("source"))
    acted = activity.select("user_id", "timestamp", *RECEIVED, "device", "location")
    found = latest_before(orders.select("partition", "offset", "order_id", "user_id", "timestamp", "amount"),
                          {"view": seen, "act": acted})
    return found.select("partition", "offset", "order_id", F.col("timestamp").alias("order_time"), "amount",
                        F.col("view.timestamp").alias("view_time"), "view.source",
                        F.col("act.timestamp").alias("activity_time"), "act.device", "act.location")
