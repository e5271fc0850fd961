"""The live jobs: order revenue, user activity and product views per window, and ended visits.

Each summary job decodes broker records, applies a watermark, aggregates per 5-minute
window in update mode and hands every micro-batch (the cumulative values of
the groups it touched) to a batch writer. The visit job follows visits across window
edges and hands over each one once, when it has ended. Offsets, watermark and state live in
the checkpoint, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide import schemas
from eventide.operators import conversion, events, summaries
from eventide.session import on_local_disk


@dataclass(frozen=True)
class JobSpec:
    """What a live job decodes, how it aggregates, and its output."""

    name: str
    decode: Callable[[DataFrame], DataFrame]
    summarize: Callable[..., DataFrame]
    schema: object
    keys: tuple[str, ...]
    count_column: str
    watermark: str
    id_column: str
    event_schema: object
    size: str = summaries.WINDOW
    #: "update" hands over changed groups, "append" only finished ones.
    output_mode: str = "update"


ORDERS = JobSpec("orders", events.orders, summaries.order_summary, schemas.ORDER_SUMMARY,
                 schemas.ORDER_SUMMARY_KEYS, "order_count", summaries.ORDER_WATERMARK,
                 "order_id", schemas.ORDER)
ACTIVITY = JobSpec("activity", events.activity, summaries.activity_summary,
                   schemas.ACTIVITY_SUMMARY, schemas.ACTIVITY_SUMMARY_KEYS, "event_count",
                   summaries.ACTIVITY_WATERMARK, "event_id", schemas.ACTIVITY)
VIEWS = JobSpec("views", events.views, summaries.view_counts, schemas.VIEW_SUMMARY,
                schemas.VIEW_SUMMARY_KEYS, "views", summaries.VIEW_WATERMARK, "view_id",
                schemas.PRODUCT_VIEW)
VISITS = JobSpec("visits", events.decode_activity, summaries.ended_visits, schemas.VISIT,
                 ("session_id", "first_event"), "events", summaries.ACTIVITY_WATERMARK,
                 "event_id", schemas.ACTIVITY, size=summaries.VISIT_GAP, output_mode="append")
#: Reads the records of two topics, so it decodes them itself.
ALERTS = JobSpec("alerts", lambda records: records, conversion.unanswered_checkouts, schemas.CHECKOUT_ALERT,
                 ("partition", "offset"), "", summaries.ACTIVITY_WATERMARK, "event_id", schemas.ACTIVITY,
                 size="10 minutes", output_mode="append")
#: For a job with one aggregate. With several, Spark tells late rows by the watermark of one batch earlier.
RECORDS_ONLY = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
                "spark.sql.streaming.statefulOperator.allowMultiple": "false"}
#: On a local disk the default manager of checkpoint files starts a process for each file that it renames,
#: and Hadoop keeps checksums of all files, so that Spark need not write its own beside them.
LOCAL_CHECKPOINT = {"spark.sql.streaming.checkpointFileManagerClass":
                    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
                    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"}
#: Spark copies the whole session for each batch that a writer persists, only to turn this off.
PERSISTED_BATCHES = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
JOBS = {spec.name: spec for spec in (ORDERS, ACTIVITY, VIEWS, VISITS)}


def live_summary(spec: JobSpec, records: DataFrame, size: str | None = None,
                 watermark: str | None = None) -> DataFrame:
    """The job's streaming aggregate over a stream of broker records."""
    return spec.summarize(spec.decode(records), size=size or spec.size,
                          watermark=watermark or spec.watermark)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str | None]):
    """Session settings that a query takes over when it starts; null ones stay as they are."""
    old = {key: spark.conf.get(key, None) for key, value in values.items() if value is not None}
    for key in old:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_job(spec: JobSpec, records: DataFrame, writer: Callable[[DataFrame, int], None],
              checkpoint: str, size: str | None = None, watermark: str | None = None,
              available_now: bool = False, processing_time: str | None = None,
              query_name: str | None = None, state_partitions: int | None = None
              ) -> StreamingQuery:
    """Start a live job: ``writer`` receives each micro-batch and its batch id.

    ``checkpoint`` is required and must be on storage that outlives the
    application. ``available_now`` makes a bounded run that stops once the
    data present at start is processed; otherwise micro-batches run back to
    back (or every ``processing_time``). State is split into ``state_partitions`` parts, by
    default as many as the session has shuffle partitions; the checkpoint keeps the number.

    A summary job hands over changed groups only, so it runs no batches without records; each batch
    drops the rows that are late by the watermark of all batches before it.
    """
    agg = live_summary(spec, records, size, watermark)
    out = (agg.writeStream.outputMode(spec.output_mode).foreachBatch(writer)
           .option("checkpointLocation", checkpoint))
    if query_name:
        out = out.queryName(query_name)
    if available_now:
        out = out.trigger(availableNow=True)
    elif processing_time:
        out = out.trigger(processingTime=processing_time)
    settings = {"spark.sql.shuffle.partitions": str(state_partitions) if state_partitions else None, **PERSISTED_BATCHES}
    if spec.output_mode == "update":
        settings |= RECORDS_ONLY
    if on_local_disk(records.sparkSession, checkpoint):
        settings |= LOCAL_CHECKPOINT
    with session_settings(records.sparkSession, settings):
        return out.start()


def run_together(spark: SparkSession, starters: list[Callable[[], StreamingQuery]]
                 ) -> list[StreamingQuery]:
    """Start several queries in this application and wait until all end.

    If one fails, every other query is stopped and the error is raised.
    """
    queries = [start() for start in starters]
    try:
        running = True
        while running:
            # Looked at before the errors: a query that fails meanwhile gets another round.
            running = any(q.isActive for q in queries)
            if running:
                spark.streams.awaitAnyTermination()
                spark.streams.resetTerminated()
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise RuntimeError(f"query {q.name or q.id} failed: {q.exception()}")
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    return queries
