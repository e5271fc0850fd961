"""Broker feeds as DataFrames.

A feed is a table of raw broker records (key, value, topic, partition,
offset, timestamp, timestampType), the shape a Kafka source delivers. The
recorded feeds are Parquet tables; live topics are read with the Kafka
source when its connector is on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# Recorded table of each topic.
FEED_TABLES = {"orders": "order_feed", "userActivity": "activity_feed",
               "productViews": "view_feed"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of broker records.

    A new query starts at ``starting_offsets``; a restarted one resumes from
    its checkpoint. ``max_offsets_per_trigger`` bounds a micro-batch so that
    a backlog is worked off in steps of known size.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_range(spark: SparkSession, servers: str, topic: str, start: str, end: str,
                     options: dict[str, str] | None = None) -> DataFrame:
    """The records of a topic between two stream offsets (JSON, as a streaming query notes them).

    A partition that ``start`` doesn't know yet is read from its beginning.
    """
    first, last = json.loads(start)[topic], json.loads(end)[topic]
    first = {partition: first.get(partition, -2) for partition in last}
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
              .option("startingOffsets", json.dumps({topic: first})).option("endingOffsets", json.dumps({topic: last})))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table read as a file stream.

    A file stream watches a folder; a table stored as a single file is
    streamed from its folder with a file-name filter.
    """
    path = path.rstrip("/")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rsplit("/", 1)[-1]):
        folder, name = path.rsplit("/", 1)
        return (spark.readStream.schema(schema).option("pathGlobFilter", name)
                .parquet(folder))
    return spark.readStream.schema(schema).parquet(path)
