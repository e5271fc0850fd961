"""Typed events from broker records.

Each decoder keeps the record's identity (partition, offset) and broker time
(``record_time``) in front of the decoded payload fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode_payload, payload_status

RECORD_ID = ("partition", "offset")


def _decode(feed: DataFrame, schema, with_record_time: bool) -> DataFrame:
    src = feed.withColumnRenamed("timestamp", "record_time") if with_record_time else feed
    keep = RECORD_ID + (("record_time",) if with_record_time else ())
    return decode_payload(src, schema, keep=keep)


def decode_orders(feed: DataFrame, with_record_time: bool = False) -> DataFrame:
    return _decode(feed, schemas.ORDER, with_record_time)


def decode_activity(feed: DataFrame, with_record_time: bool = False) -> DataFrame:
    return _decode(feed, schemas.ACTIVITY, with_record_time)


def decode_views(feed: DataFrame, with_record_time: bool = False) -> DataFrame:
    return _decode(feed, schemas.PRODUCT_VIEW, with_record_time)


def timed(events: DataFrame) -> DataFrame:
    """Events that carry an event time; only these reach a time summary."""
    return events.filter(F.col("timestamp").isNotNull())


def orders(feed: DataFrame, with_record_time: bool = False) -> DataFrame:
    """Decoded orders with an event time, repeats kept."""
    return timed(decode_orders(feed, with_record_time))


def activity(feed: DataFrame, with_record_time: bool = False) -> DataFrame:
    """Decoded activity events with an event time, repeats kept."""
    return timed(decode_activity(feed, with_record_time))


def views(feed: DataFrame, with_record_time: bool = False) -> DataFrame:
    """Decoded product views with an event time, repeats kept."""
    return timed(decode_views(feed, with_record_time))


def with_status(feed: DataFrame, schema) -> DataFrame:
    """Decoded records plus ``status`` (see ``payload_status``) and the raw value."""
    src = feed.withColumnRenamed("timestamp", "record_time")
    decoded = decode_payload(src, schema, keep=RECORD_ID + ("record_time", "value"))
    return decoded.withColumn("status", payload_status("value", "timestamp"))
