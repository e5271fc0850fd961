"""Side tables of the rows that a running job drops as late.

A streaming aggregate drops late rows silently. Before a micro-batch runs, Spark notes in the
checkpoint what it will read and with which watermark. The writer here looks this up, reads
the same records again and keeps those that the aggregate drops. It runs as part of the batch, or
once for several batches: a batch that fails and is repeated writes its late rows again in the same place.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events
from eventide.functions.codec import decode_payload
from eventide.session import exists, number_table, small_text
from eventide.streaming.sinks import BATCH_FOLDER


def planned_batch(spark: SparkSession, checkpoint: str, batch_id: int) -> tuple[int, str | None]:
    """Watermark (epoch milliseconds, 0 for none yet) of a batch and the source offset it reads up to."""
    _, settings, offset, *_ = small_text(spark, f"{checkpoint}/offsets/{batch_id}").split("\n")
    return json.loads(settings)["batchWatermarkMs"], None if offset == "-" else offset


class LateRowWriter:
    """foreachBatch writer of a job's late rows, one folder per batch that had any data.

    ``records(spans)`` gives the broker records of several batches, each known by the source offsets
    it lies between, as a batch table with the batch in ``write_batch``. Rows carry the decoded event,
    its record time, its window and the watermark that dropped it. With ``every`` the late rows of so
    many batches are written together, in the folder of the first; ``close`` writes those that still wait.
    """

    def __init__(self, spec, checkpoint: str, target: str,
                 records: Callable[[dict[int, tuple[str | None, str]]], DataFrame], size: str | None = None, every: int = 1):
        self.spec, self.checkpoint, self.target = spec, checkpoint, target
        self.records, self.size, self.every = records, size or spec.size, every
        self.waiting: dict[int, tuple[int, str | None, str]] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            return
        _, start = planned_batch(spark, self.checkpoint, batch_id - 1)
        watermark, end = planned_batch(spark, self.checkpoint, batch_id)
        if len(self.waiting) >= self.every:
            self._write(spark)
        if watermark and start != end:
            self.waiting[batch_id] = watermark, start, end
        if self.every == 1:
            self._write(spark)

    def close(self, spark: SparkSession) -> None:
        """Write the late rows of the batches that wait, except one that did not end: it will be repeated."""
        if self.waiting and not exists(spark, f"{self.checkpoint}/commits/{max(self.waiting)}"):
            del self.waiting[max(self.waiting)]
        self._write(spark)

    def _write(self, spark: SparkSession) -> None:
        if not self.waiting:
            return
        marks = number_table(spark, [(batch, mark) for batch, (mark, *_) in self.waiting.items()], f"{BATCH_FOLDER} long, mark long")
        records = self.records({batch: (start, end) for batch, (_, start, end) in self.waiting.items()})
        rows = late_events(self.spec, records.join(F.broadcast(marks), BATCH_FOLDER), self.size)
        # Late rows are few: they go to few files, those of a window together.
        rows.drop(BATCH_FOLDER).hint("rebalance", F.col("window_end")).write.mode("overwrite").parquet(f"{self.target}/{BATCH_FOLDER}={min(self.waiting)}")
        self.waiting.clear()


def late_events(spec, records: DataFrame, size: str) -> DataFrame:
    """Events of ``records`` whose window had ended at the watermark of their batch, ``mark`` (epoch milliseconds)."""
    decoded = decode_payload(records.withColumnRenamed("timestamp", "record_time"), spec.event_schema,
                             keep=("partition", "offset", "record_time", BATCH_FOLDER, "mark"))
    window = F.window("timestamp", size)
    return (events.timed(decoded).withColumn("window_start", window.start).withColumn("window_end", window.end)
            .withColumn("watermark", F.timestamp_millis("mark")).drop("mark").where(F.col("window_end") <= F.col("watermark")))


def batch_by_batch(read: Callable[[str | None, str], DataFrame]) -> Callable[[dict[int, tuple[str | None, str]]], DataFrame]:
    """``records`` for ``LateRowWriter`` from a function that reads what lies between two offsets."""
    def records(spans: dict[int, tuple[str | None, str]]) -> DataFrame:
        return reduce(DataFrame.unionByName, [read(*span).withColumn(BATCH_FOLDER, F.lit(batch).cast("long")) for batch, span in spans.items()])
    return records


def at_once(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One batch writer that calls several at the same time and waits for all; it fails if one does."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The threads take over the query's job group, so that stopping it stops their work too.
        with ThreadPoolExecutor(len(writers)) as pool:
            running = [pool.submit(inheritable_thread_target(batch.sparkSession)(writer), batch, batch_id) for writer in writers]
        for result in running:
            result.result()
    return write


def in_turn(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One batch writer that calls several."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for writer in writers:
            writer(batch, batch_id)
    return write
