"""Replay a recorded broker feed through streaming queries, step by step.

A recorded topic (for example a Kafka dump in Parquet) is staged once,
partitioned by record-time step (a UTC clock hour by default). A query watches
one folder; each step's files are moved into it, become exactly one micro-batch,
and are moved back. So the query keeps running from step to step as a live job
does, lists only the step at hand, and a later query can resume from its checkpoint.
Staging reads the feed once; no step is copied.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.schemas import BROKER_RECORD
from eventide.session import number_table
from eventide.streaming.sinks import BATCH_FOLDER

HOUR_US = 3_600_000_000
STEP_COLUMN = "record_step"
#: A staged file of fewer records isn't worth a task of its own.
FILE_RECORDS = 2_500


def record_step(ts: str = "timestamp", step_us: int = HOUR_US):
    """Index of the epoch-aligned record-time step holding ``ts``."""
    return F.expr(f"floor(unix_micros({ts}) / {step_us})")


class FeedReplay:
    """A recorded feed staged for step-by-step streaming."""

    def __init__(self, spark: SparkSession, feed: DataFrame, root: str,
                 step_us: int = HOUR_US):
        self.spark, self.root, self.step_us = spark, root.rstrip("/"), step_us
        self.staged, self.shown = f"{self.root}/staged", f"{self.root}/shown"
        records = feed.select(*[f.name for f in BROKER_RECORD.fields]).withColumn(
            STEP_COLUMN, record_step("timestamp", step_us))
        # One row per non-empty step: bounded by the time span, not the data volume.
        found = dict(records.groupBy(STEP_COLUMN).count().collect())
        self.steps: list[int] = sorted(found)
        #: Records of the busiest step.
        self.busiest: int = max(found.values(), default=0)
        # Rows of a step go to few files, small steps to one; busy ones to as many as there are cores to read them.
        most = max(FILE_RECORDS, -(-self.busiest // spark.sparkContext.defaultParallelism))
        (records.hint("rebalance", F.col(STEP_COLUMN)).write.mode("overwrite").option("maxRecordsPerFile", most)
         .partitionBy(STEP_COLUMN).parquet(self.staged))
        self.in_view: set[int] = set()
        #: Steps in view that have ended.
        self.ended: list[int] = []

    def step_start(self, index: int):
        """Record-time start of step ``index`` as epoch microseconds."""
        return self.steps[index] * self.step_us

    def index_before(self, instant_us: int) -> int:
        """Number of steps that start before ``instant_us``."""
        return sum(1 for s in self.steps if s * self.step_us < instant_us)

    def _move(self, index: int, source: str, target: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        name = f"{STEP_COLUMN}={self.steps[index]}"
        files = path(source).getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(path(target))
        if files.exists(path(f"{source}/{name}")) and not files.rename(path(f"{source}/{name}"), path(f"{target}/{name}")):
            raise OSError(f"could not move step {name} from {source} to {target}")

    def show(self, index: int) -> None:
        """Let the watching query see step ``index``; needs a store that renames folders at once."""
        self._move(index, self.staged, self.shown)
        self.in_view.add(index)

    def hide(self, index: int) -> None:
        self._move(index, self.shown, self.staged)
        self.in_view.discard(index)

    def put_away(self) -> None:
        """Hide the steps that have ended; only while no query lists the folder: in a batch writer or after a stop."""
        while self.ended:
            self.hide(self.ended.pop())

    def stream(self) -> DataFrame:
        """Streaming broker records of the steps as they are shown."""
        return self.spark.readStream.schema(BROKER_RECORD).parquet(f"{self.shown}/*")

    def batches(self, spans: dict[int, tuple[str | None, str]]) -> DataFrame:
        """The records of several micro-batches, each given by the source offsets it lies between.

        The source counts the steps it has read, so its offsets are step indices. Steps may be moved
        only when no query over this table runs.
        """
        batch_of = [(self.steps[i], batch) for batch, (start, end) in spans.items()
                    for i in range(json.loads(start)["logOffset"] + 1 if start else 0, json.loads(end)["logOffset"] + 1)]
        steps = number_table(self.spark, batch_of, f"{STEP_COLUMN} long, {BATCH_FOLDER} long")
        schema = T.StructType([*BROKER_RECORD.fields, T.StructField(STEP_COLUMN, T.LongType())])
        wanted = F.col(STEP_COLUMN).isin([step for step, _ in batch_of])
        records = self.spark.read.schema(schema).parquet(self.staged).where(wanted)
        if self.in_view:
            records = records.unionByName(self.spark.read.schema(schema).parquet(self.shown).where(wanted))
        return records.join(F.broadcast(steps), STEP_COLUMN).drop(STEP_COLUMN)

    def step_table(self) -> DataFrame:
        """The staged feed as a batch table with its step index (0 = first non-empty step)."""
        index = number_table(self.spark, list(enumerate(self.steps)), f"step_index int, {STEP_COLUMN} long")
        return self.spark.read.parquet(self.staged).join(F.broadcast(index), STEP_COLUMN)


def run_steps(replays: list[tuple[FeedReplay, Callable[[DataFrame], StreamingQuery]]],
              start: int = 0, stop: int | None = None,
              on_step: Callable[[int, list[StreamingQuery]], None] | None = None) -> None:
    """Run one or more queries through steps ``start..stop-1``, together.

    Each callable starts its query over the given source. The queries run at the same time and
    all finish a step before the next is shown. An idle query lists the folder it watches, so steps that
    have ended stay there until the queries stop or a batch writer calls ``put_away``. If one fails, all are
    stopped and the error is raised; the step at hand then stays in view, so that a restarted query finds its files again.
    """
    last = max(len(r.steps) for r, _ in replays) if stop is None else stop
    queries: list[StreamingQuery] = []
    try:
        for i in range(start, last):
            moving = [r for r, _ in replays if i < len(r.steps)]
            for replay in moving:
                replay.show(i)
            if not queries:
                for replay, starter in replays:
                    queries.append(starter(replay.stream()))
            for q in queries:
                q.processAllAvailable()
            for replay in moving:
                replay.ended.append(i)
            if on_step:
                on_step(i, queries)
    finally:
        for q in queries:
            q.stop()
        for replay, _ in replays:
            replay.put_away()


BatchWriter = Callable[[DataFrame, int], None]


def run_without_pause(jobs: list[tuple[FeedReplay, BatchWriter, Callable[[DataFrame, BatchWriter], StreamingQuery]]],
                      start: int = 0, stop: int | None = None,
                      on_step: Callable[[int, int, StreamingQuery], None] | None = None) -> None:
    """Run queries through steps ``start..stop-1``, each at its own pace and never idle between steps.

    For queries that run one batch for each step and none without records. Each comes as its replay,
    its batch writer and a callable that starts it over a source with a writer. The files of a batch
    are fixed once its writer is called: then the step before is put away and the next one is shown,
    so that the query finds it as soon as the batch ends. ``on_step`` gets the job's number, the step
    and the query when a step has ended. If one query fails, the others end with the step they are at
    and the error is raised; steps at hand stay in view, so that a restarted query finds its files again.
    """
    queries: list[StreamingQuery] = []
    ends = [len(replay.steps) if stop is None else min(stop, len(replay.steps)) for replay, *_ in jobs]
    shown, running = [start] * len(jobs), [-1] * len(jobs)

    def advance(job: int) -> None:
        """Put the step at hand away, now that it has ended."""
        jobs[job][0].hide(shown[job])
        if on_step:
            on_step(job, shown[job], queries[job])
        shown[job] += 1

    def following(job: int, writer: BatchWriter) -> BatchWriter:
        def write(batch: DataFrame, batch_id: int) -> None:
            if running[job] == shown[job]:
                advance(job)
            running[job] = shown[job]
            if shown[job] + 1 < ends[job] and all(q.isActive for q in queries):
                jobs[job][0].show(shown[job] + 1)
            writer(batch, batch_id)
        return write

    try:
        for job, (replay, writer, starter) in enumerate(jobs):
            if start < ends[job]:
                replay.show(start)
            queries.append(starter(replay.stream(), following(job, writer)))
        for query in queries:
            query.processAllAvailable()
        for job, query in enumerate(queries):
            while shown[job] < ends[job]:
                # More than one round only for a query that had done its first step before it was started again.
                for q in queries:
                    q.processAllAvailable()
                advance(job)
                if shown[job] < ends[job]:
                    jobs[job][0].show(shown[job])
                    query.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
