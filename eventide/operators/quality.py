"""Data-quality checks on broker feeds: quarantine, counts, copies, delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codec import decode_payload, only_object, payload_text
from eventide.functions.timeline import hour_start

BAD_PAYLOAD = ("no_payload", "malformed")


def quarantine(status_rows: DataFrame) -> DataFrame:
    """Records that yield no event with an event time, with the reason."""
    return (status_rows.filter(F.col("status") != "ok")
            .select("partition", "offset", "record_time", F.col("status").alias("reason"),
                    payload_text("value").alias("payload")))


def hourly_quality(status_rows: DataFrame, id_col: str,
                   checks: dict[str, Column]) -> DataFrame:
    """Counts per UTC hour of record time.

    ``resent`` counts records whose id already occurred at an earlier
    (record_time, partition, offset): per hour, the records with an id minus
    the ids first seen in that hour. Rows are first combined per (hour, id), so
    finding an id's first hour orders nothing and reads the feed once.
    """
    is_object = F.col("status").isin("ok", "no_event_time")
    flags = {"records": F.lit(True),
             "bad_payload": F.col("status").isin(*BAD_PAYLOAD),
             "no_event_time": F.col("status") == "no_event_time"}
    flags.update({name: is_object & cond for name, cond in checks.items()})
    per_id = (
        status_rows.groupBy(hour_start("record_time").alias("hour_start"), id_col)
        .agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()],
             F.min(F.struct("record_time", "partition", "offset")).alias("first"))
        .withColumn("earliest", F.min("first").over(Window.partitionBy(id_col))))
    again = F.col("records") - F.col("first").eqNullSafe(F.col("earliest")).cast("long")
    return per_id.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in flags],
        F.coalesce(F.sum(F.when(F.col(id_col).isNotNull(), again)), F.lit(0)).alias("resent"))


def copies(decoded: DataFrame, id_col: str) -> DataFrame:
    """Ids carried by two or more records: copies, distinct payloads, first/last record time."""
    return (decoded.filter(F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.sha2("value", 256)).alias("distinct_payloads"),
                 F.min("record_time").alias("first_record_time"),
                 F.max("record_time").alias("last_record_time"))
            .filter(F.col("copies") >= 2))


# Delay bands (lower bound inclusive), in seconds.
DELAY_BANDS = [("negative", None, 0), ("under_10s", 0, 10), ("10s_to_2m", 10, 120),
               ("2m_to_10m", 120, 600), ("10m_to_1h", 600, 3600), ("1h_to_6h", 3600, 21600),
               ("6h_or_more", 21600, None)]


def delay_band(delay_us: Column) -> Column:
    expr = None
    for name, low, high in DELAY_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay_us >= F.lit(low * 1_000_000))
        if high is not None:
            cond = cond & (delay_us < F.lit(high * 1_000_000))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def arrival_delays(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and delay band: records and the largest delay in whole seconds.

    ``feeds`` maps a feed label to decoded events with ``record_time`` and
    ``timestamp``.
    """
    parts = [df.select(F.lit(label).alias("feed"),
                       (F.unix_micros("record_time") - F.unix_micros("timestamp")).alias("d"))
             for label, df in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.groupBy("feed", delay_band(F.col("d")).alias("band"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.expr("max(d) div 1000000").alias("max_delay_seconds")))


def watermark_coverage(feeds: dict[str, DataFrame], delays_minutes=(0, 2, 5, 10, 30, 60),
                       size: str = "5 minutes") -> DataFrame:
    """Share of events recorded before their window end plus each candidate delay."""
    out = []
    for label, df in feeds.items():
        ends = df.select("record_time", F.window("timestamp", size).end.alias("we"))
        aggs = [F.count(F.lit(1)).alias("events")]
        aggs += [F.count(F.when(F.col("record_time") < F.col("we") + F.expr(f"INTERVAL {d} MINUTES"),
                                1)).alias(f"d{d}") for d in delays_minutes]
        wide = ends.agg(*aggs)
        stack = ", ".join(f"{d}, d{d}" for d in delays_minutes)
        long = wide.select(F.lit(label).alias("feed"), "events",
                           F.expr(f"stack({len(delays_minutes)}, {stack}) as (delay_minutes, on_time)"))
        out.append(long)
    rows = reduce(DataFrame.unionByName, out)
    return rows.select("feed", F.col("delay_minutes").cast("int"), "events",
                       F.col("on_time").cast("long"),
                       F.try_divide(F.col("on_time"), F.col("events")).cast("double").alias("share"))


def json_type(value: Column) -> Column:
    """What a variant holds, in the terms of JSON."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def sent_fields(feed: DataFrame, schema: T.StructType) -> DataFrame:
    """Which fields producers send, with which types, and how many values decoding loses.

    A value is lost if it isn't null but ``schema`` lacks its field or turns it into null. Payloads
    that are not one JSON object have no fields. A name repeated in one object counts each time.
    """
    rows = decode_payload(feed.withColumnRenamed("timestamp", "record_time"), schema, keep=("record_time", "value"))
    kept = F.array_compact(F.array(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in schema.names]))
    whole = F.get(only_object(payload_text("value"), T.MapType(T.StringType(), T.VariantType())), F.lit(0))
    fields = (rows.select("record_time", kept.alias("kept"), F.explode(whole).alias("field", "sent"))
              .select("record_time", "field", json_type(F.col("sent")).alias("json_type"), F.array_contains("kept", F.col("field")).alias("kept")))
    return fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_if((F.col("json_type") != "null") & ~F.col("kept")).alias("lost"),
        F.min("record_time").alias("first_seen"), F.max("record_time").alias("last_seen"))
