"""Publishing records as unkeyed broker messages: to Kafka, or to a folder stand-in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import schemas
from eventide.functions.codec import decode_payload, encode_record


def as_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Broker-record shape: null key, UTF-8 value, topic, plus any extra columns."""
    extra = [c for c in messages.columns if c != "value"]
    return messages.select(F.lit(None).cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"),
                           F.lit(topic).alias("topic"), *extra)


def publish_to_folder(messages: DataFrame, path: str, topic: str) -> None:
    """Write messages (a ``value`` column) as a Parquet folder, one row per message."""
    as_messages(messages, topic).write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str,
                     options: dict[str, str] | None = None) -> None:
    """Send each row's ``value`` as one unkeyed message (needs the Kafka connector)."""
    writer = (messages.select(F.col("value").cast("binary").alias("value")).write
              .format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


@dataclass(frozen=True)
class Outlet:
    """A topic and the events that go to it: those whose id is not null."""

    topic: str
    id_column: str
    schema: T.StructType


OUTLETS = (Outlet("orders", "order_id", schemas.ORDER), Outlet("userActivity", "event_id", schemas.ACTIVITY),
           Outlet("productViews", "view_id", schemas.PRODUCT_VIEW))


def encoded(records: DataFrame, outlet: Outlet) -> DataFrame:
    """Canonical messages for ``outlet`` with the record that each comes from."""
    decoded = decode_payload(records, outlet.schema, keep=("partition", "offset"))
    return decoded.where(F.col(outlet.id_column).isNotNull()).select(
        encode_record(*outlet.schema.names).alias("value"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"))


def start_publishing(records: DataFrame, outlet: Outlet, checkpoint: str, folder: str | None = None,
                     kafka: dict[str, str] | None = None, available_now: bool = False) -> StreamingQuery:
    """Publish a stream of broker records continuously, as unkeyed messages.

    To a folder every message goes exactly once, restarts included: the sink notes which files
    belong to finished batches. To Kafka (``kafka`` holds the connector's options, such as
    ``kafka.bootstrap.servers``) nothing is lost, but a batch that was cut off is sent again.
    """
    if (folder is None) == (kafka is None):
        raise ValueError("give exactly one of folder or kafka")
    messages = as_messages(encoded(records, outlet), outlet.topic)
    if folder is not None:
        writer = messages.writeStream.format("parquet").option("path", folder)
    else:
        writer = messages.select("value", "topic").writeStream.format("kafka").options(**kafka)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).queryName(f"publish_{outlet.topic}").start()
