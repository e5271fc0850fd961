"""The live jobs run over a recorded feed, and the tables they produce.

A recorded feed is replayed through a live job one micro-batch per UTC hour
of record time (see ``sources.replay``): the job's own streaming aggregate,
watermark, state and checkpoint do the work, and its batch writer appends the
changelog and the late rows. The changelog, its current values and the job
reports are then read from what the run wrote. Queries over the same feed share
one run for as long as the feed's files and the run's own stay as they are.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import schemas
from eventide.functions.codec import decode_payload
from eventide.operators import events
from eventide.operators.changelog import current_values, late_by_delay, late_rows
from eventide.operators.summaries import WINDOW, conform, exact_sum, order_summary
from eventide.plans import common
from eventide.schemas import BROKER_RECORD
from eventide.session import new_run_dir, number_table, on_local_disk, shared_state_dir, subfolders
from eventide.sources.feeds import read_table, stream_table
from eventide.sources.replay import HOUR_US, STEP_COLUMN, FeedReplay, run_steps, run_without_pause
from eventide.streaming.jobs import ALERTS, JOBS, LOCAL_CHECKPOINT, JobSpec, session_settings, start_job
from eventide.streaming.late import LateRowWriter, in_turn
from eventide.streaming.publish import OUTLETS, start_publishing
from eventide.streaming.sinks import BATCH_FOLDER, SummaryAppender, preview, read_summary

FEED_TABLES = {"orders": "order_feed", "activity": "activity_feed", "views": "view_feed",
               "visits": "activity_feed"}
#: The jobs that the entry point runs in one application.
TOGETHER = ("orders", "activity")
#: Records of a micro-batch for each part of a job's state; a part costs several small files a batch.
STATE_PART_RECORDS = 50_000
#: A replay writes the late rows of so many batches together.
LATE_BATCHES = 200
RESUME_AT = "2026-03-15T12:00:00Z"


def _delay_us(delay: str) -> int:
    n, unit = delay.split()
    return int(n) * {"minute": 60, "minutes": 60, "second": 1, "seconds": 1,
                     "hour": 3600, "hours": 3600}[unit] * 1_000_000


@dataclass
class LiveRun:
    """What one replay of a feed through a live job wrote."""

    spec: JobSpec
    replay: FeedReplay
    sink: str
    checkpoint: str
    size: str = ""
    watermark: str = ""
    #: Batches that wrote rows, and those that wrote a table of late rows.
    written: list[int] = field(default_factory=list)
    batch_steps: dict[int, int] = field(default_factory=dict)
    progress: list[dict] = field(default_factory=list)
    side: LateRowWriter | None = None

    def __post_init__(self):
        self.size = self.size or self.spec.size
        self.watermark = self.watermark or self.spec.watermark

    @property
    def late(self) -> str:
        """Folder of the rows that the job dropped."""
        return f"{self.replay.root}/late"

    def writer(self) -> Callable[[DataFrame, int], None]:
        """Appends summary and late rows of each batch, and remembers which batches wrote."""
        appender = SummaryAppender(self.spec.schema, target=self.sink)

        def note(batch: DataFrame, batch_id: int) -> None:
            self.written = sorted({*self.written, *(b for b, _ in appender.written)})
        if self.spec.output_mode == "append":
            return in_turn(appender, note)
        self.side = LateRowWriter(self.spec, self.checkpoint, self.late, self.replay.batches, self.size, every=LATE_BATCHES)
        return in_turn(appender, note, self.side)

    def intact(self, spark: SparkSession) -> bool:
        """Whether everything the run wrote is still there: shared folders may be emptied between jobs."""
        if self.replay.steps and not subfolders(spark, self.replay.root):
            return False
        found = set(subfolders(spark, self.sink))
        return all(f"{BATCH_FOLDER}={b}" in found for b in self.written)

    def starter(self, writer: Callable[[DataFrame, int], None], state_partitions: int | None):
        """Starts the job; by default its state has as many parts as the busiest step needs."""
        return lambda source: self.start(source, writer, state_partitions)

    def start(self, source: DataFrame, writer: Callable[[DataFrame, int], None], state_partitions: int | None):
        parts = state_partitions or -(-self.replay.busiest // STATE_PART_RECORDS) or 1
        return start_job(self.spec, source, writer, self.checkpoint, size=self.size,
                         watermark=self.watermark, state_partitions=parts)

    def record(self, index: int, query) -> None:
        last = query.lastProgress
        # Earlier batches are looked up only when the last one had no records.
        for p in [last] if last and last["numInputRows"] > 0 else query.recentProgress:
            if p["numInputRows"] > 0 and p["batchId"] not in self.batch_steps:
                self.progress.append(p)
                self.batch_steps[p["batchId"]] = index


def prepare(spark: SparkSession, data_dir: str, job: str, size: str | None = None,
            watermark: str | None = None) -> LiveRun:
    root = new_run_dir(spark, f"live-{job}")
    replay = FeedReplay(spark, read_table(spark, data_dir, FEED_TABLES[job]), root)
    return LiveRun(JOBS[job], replay, f"{root}/summary", f"{root}/checkpoint", size or "", watermark or "")


def replay_job(spark: SparkSession, run: LiveRun,
               writer: Callable[[DataFrame, int], None] | None = None,
               start: int = 0, stop: int | None = None,
               state_partitions: int | None = None) -> LiveRun:
    """Feed steps ``start..stop-1`` of the run's replay through its live job."""
    _run_jobs([(run, writer or run.writer())], start, stop, state_partitions)
    return run


def _run_jobs(jobs: list[tuple[LiveRun, Callable[[DataFrame, int], None]]], start: int = 0, stop: int | None = None,
              state_partitions: int | None = None) -> None:
    """Run live jobs at the same time, each with its batch writer; late rows that wait are written at the end."""
    spark = jobs[0][0].replay.spark
    # A source keeps its log by the settings of the session that reads it, from when its query has started.
    local = all(on_local_disk(spark, run.checkpoint) for run, _ in jobs)
    try:
        with session_settings(spark, LOCAL_CHECKPOINT if local else {}):
            _replay_jobs(jobs, start, stop, state_partitions)
    finally:
        for run, _ in jobs:
            if run.side:
                run.side.close(spark)


def _replay_jobs(jobs: list[tuple[LiveRun, Callable[[DataFrame, int], None]]], start: int, stop: int | None,
                 state_partitions: int | None) -> None:
    if all(run.spec.output_mode == "update" for run, _ in jobs):
        run_without_pause([(run.replay, writer, lambda source, w, run=run: run.start(source, w, state_partitions)) for run, writer in jobs],
                          start, stop, lambda job, i, query: jobs[job][0].record(i, query))
        return

    # A job that hands over finished groups needs a batch without records after each step.
    def on_step(i: int, queries) -> None:
        for (run, _), query in zip(jobs, queries, strict=True):
            run.record(i, query)
    run_steps([(run.replay, run.starter(in_turn(lambda *_, run=run: run.replay.put_away(), writer), state_partitions)) for run, writer in jobs],
              start, stop, on_step)


_RUNS: dict[tuple, LiveRun] = {}


def _run_key(spark: SparkSession, data_dir: str, job: str) -> tuple:
    """The feed and its files as they are now: names, lengths and modification times."""
    path = f"{data_dir.rstrip('/')}/{FEED_TABLES[job]}.parquet"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
             .agg(F.count("*"), F.sum("h")).first())
    return shared_state_dir(spark), path, tuple(files)


def live_runs(spark: SparkSession, data_dir: str, *jobs: str) -> list[LiveRun]:
    """The full replay of each job over ``data_dir``.

    It is made anew when the feed's files change or when what the run wrote is gone. Jobs that
    have no run yet are replayed at the same time; their runs are kept for later reads.
    """
    keys = {job: (job, *_run_key(spark, data_dir, job)) for job in jobs}
    missing = [job for job in jobs if keys[job] not in _RUNS or not _RUNS[keys[job]].intact(spark)]
    if missing:
        for run in run_live_jobs(spark, [prepare(spark, data_dir, job) for job in missing]):
            _RUNS[keys[run.spec.name]] = run
    return [_RUNS[keys[job]] for job in jobs]


def live_run(spark: SparkSession, data_dir: str, job: str) -> LiveRun:
    """The full replay of one job over ``data_dir``."""
    return live_runs(spark, data_dir, job)[0]


def changelog_of(spark: SparkSession, run: LiveRun, step: int | None = None) -> DataFrame:
    """Rows the job appended, with batch_id = index of the record-time step (0 first).

    With ``step`` only the rows of that one; no other batch is read for it.
    """
    schema = run.spec.schema
    columns = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    written = [b for b in run.written if step is None or run.batch_steps.get(b) == step]
    if not written:
        return spark.createDataFrame([], "batch_id long, " + schema.simpleString()[7:-1])
    # A folder that is gone since raises here: a lost changelog isn't an empty one.
    if step is not None:
        rows = spark.read.schema(schema).parquet(*[f"{run.sink}/{BATCH_FOLDER}={b}" for b in written])
        return rows.select(F.lit(step).cast("long").alias("batch_id"), *columns)
    mapping = number_table(spark, sorted(run.batch_steps.items()), f"{BATCH_FOLDER} long, batch_id long")
    rows = spark.read.parquet(run.sink).join(F.broadcast(mapping), BATCH_FOLDER)
    return rows.select("batch_id", *columns)


def watermarks_of(spark: SparkSession, run: LiveRun, decoded: DataFrame) -> DataFrame:
    """Per step: the latest event time of all earlier steps minus the delay."""
    per_step = dict(decoded.groupBy("step_index").agg(F.max(F.unix_micros("timestamp")))
                    .collect())
    delay, rows, latest = _delay_us(run.watermark), [], None
    for i in range(len(run.replay.steps)):
        rows.append((i, None if latest is None else latest - delay))
        if per_step.get(i) is not None:
            latest = per_step[i] if latest is None else max(latest, per_step[i])
    marks = number_table(spark, rows, "step_index int, wm long")
    return marks.select("step_index", F.timestamp_micros("wm").alias("watermark"))


def decoded_steps(run: LiveRun) -> DataFrame:
    """The replayed events with their record time and micro-batch (step) index."""
    src = (run.replay.step_table().drop(STEP_COLUMN)
           .withColumnRenamed("timestamp", "record_time"))
    return events.timed(decode_payload(src, run.spec.event_schema,
                                       keep=("partition", "offset", "record_time", "step_index")))


def late_rows_of(spark: SparkSession, run: LiveRun) -> DataFrame:
    decoded = decoded_steps(run)
    return late_rows(decoded, watermarks_of(spark, run, decoded), run.size)


def _current(spark, run: LiveRun) -> DataFrame:
    return current_values(changelog_of(spark, run).drop("batch_id"), run.spec.keys,
                          run.spec.count_column)


# Queries ------------------------------------------------------------------------------

def live_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order job over the recorded order feed: final value per window, category, payment."""
    return _current(spark, live_run(spark, data_dir, "orders"))


def live_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live activity job over the recorded activity feed: final value per window and user key."""
    return _current(spark, live_run(spark, data_dir, "activity"))


def order_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the live order job appended, one per touched group and micro-batch."""
    return changelog_of(spark, live_run(spark, data_dir, "orders"))


def activity_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the live activity job appended, one per touched group and micro-batch."""
    return changelog_of(spark, live_run(spark, data_dir, "activity"))


def order_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the live order job dropped as late, with the watermark that dropped them."""
    run = live_run(spark, data_dir, "orders")
    path = new_run_dir(spark, "order_late_rows")
    late_rows_of(spark, run).select(
        "partition", "offset", "order_id", "timestamp", "record_time", "window_start",
        "watermark").write.parquet(path)
    return spark.read.parquet(path)


def activity_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity events the live activity job dropped as late."""
    run = live_run(spark, data_dir, "activity")
    path = new_run_dir(spark, "activity_late_rows")
    late_rows_of(spark, run).select(
        "partition", "offset", "event_id", "user_id", "timestamp", "record_time",
        "window_start", "watermark").write.parquet(path)
    return spark.read.parquet(path)


def view_summary_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live product-view job over the recorded view feed: final count per window, category, device."""
    return _current(spark, live_run(spark, data_dir, "views"))


def live_visit_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live visit job over the recorded activity feed: every visit that has ended, written once."""
    run = live_run(spark, data_dir, "visits")
    if not run.written:
        return spark.createDataFrame([], run.spec.schema)
    return conform(spark.read.parquet(run.sink), run.spec.schema)


def checkout_alerts(spark: SparkSession, run: LiveRun) -> DataFrame:
    """The alert table that a run of the alert job wrote."""
    return conform(spark.read.parquet(run.sink), run.spec.schema) if run.written else spark.createDataFrame([], run.spec.schema)


def prepare_alerts(spark: SparkSession, orders: DataFrame, activity: DataFrame) -> LiveRun:
    """The alert job over two recorded feeds, each hour of both in one micro-batch."""
    root = new_run_dir(spark, "live-alerts")
    return LiveRun(ALERTS, FeedReplay(spark, orders.unionByName(activity), root), f"{root}/summary", f"{root}/checkpoint")


def live_checkout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alert job over the recorded feeds: checkouts that no order followed within ten minutes."""
    run = prepare_alerts(spark, common.order_feed(spark, data_dir), common.activity_feed(spark, data_dir))
    return checkout_alerts(spark, replay_job(spark, run))


def late_table(spark: SparkSession, run: LiveRun) -> DataFrame:
    """The rows that the job's run wrote to its side table: ``timestamp, record_time, window_end, watermark``."""
    columns = ("timestamp", "record_time", "window_end", "watermark")
    return read_summary(spark, run.late, T.StructType([T.StructField(c, T.TimestampType()) for c in columns]))


def late_rows_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each live job dropped, by how long after the event they arrived."""
    parts, jobs = [], ("orders", "activity", "views")
    for job, run in zip(jobs, live_runs(spark, data_dir, *jobs), strict=True):
        # Only the totals are needed: one number for each job.
        total = run.spec.decode(read_table(spark, data_dir, FEED_TABLES[job])).count()
        parts.append(late_by_delay(late_table(spark, run), total).select(F.lit(job).alias("job"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def summary_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the live order job's first micro-batch, as shown to operators."""
    log = changelog_of(spark, live_run(spark, data_dir, "orders"))
    return preview(log.filter(F.col("batch_id") == 0).drop("batch_id"), 5)


def order_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the orders and revenue the live summary lost to late arrival."""
    run = live_run(spark, data_dir, "orders")
    full = order_summary(common.orders(spark, data_dir))
    live = _current(spark, run)
    keys = list(run.spec.keys)
    j = full.join(live.select(*[live[k].alias(f"l_{k}") for k in keys],
                              live["order_count"].alias("live_count")),
                  [full[k].eqNullSafe(F.col(f"l_{k}")) for k in keys], "left")
    j = j.withColumn("missing_orders", F.col("order_count") - F.coalesce("live_count", F.lit(0)))
    j = j.filter(F.col("missing_orders") > 0)
    late = late_rows_of(spark, run).groupBy(
        F.col("window_start").alias("m_ws"), F.col("category").alias("m_cat"),
        F.col("payment_method").alias("m_pm")).agg(exact_sum("amount").alias("missing_revenue"))
    j = j.join(late, j.window_start.eqNullSafe(late.m_ws) & j.category.eqNullSafe(late.m_cat)
               & j.payment_method.eqNullSafe(late.m_pm), "left")
    return j.select("window_start", "category", "payment_method",
                    F.col("missing_orders").cast("long"), "missing_revenue",
                    F.col("total_revenue").alias("corrected_revenue"),
                    F.col("order_count").alias("corrected_orders"))


def _resumed(spark: SparkSession, data_dir: str, job: str, stop_before: str) -> DataFrame:
    run = prepare(spark, data_dir, job)
    instant = int(dt.datetime.fromisoformat(stop_before).timestamp()) * 1_000_000
    split = run.replay.index_before(instant)
    replay_job(spark, run, stop=split)
    # The first application stops here; the second resumes from the same checkpoint.
    replay_job(spark, run, start=split)
    return _current(spark, run)


def order_stream_resume(spark: SparkSession, data_dir: str,
                        stop_before: str = RESUME_AT) -> DataFrame:
    """Live order job stopped midway (before ``stop_before``) and resumed from its checkpoint."""
    return _resumed(spark, data_dir, "orders", stop_before)


def activity_stream_resume(spark: SparkSession, data_dir: str,
                           stop_before: str = RESUME_AT) -> DataFrame:
    """Live activity job stopped midway and resumed from its checkpoint."""
    return _resumed(spark, data_dir, "activity", stop_before)


def run_live_jobs(spark: SparkSession, runs: list[LiveRun],
                  state_partitions: int | None = None) -> list[LiveRun]:
    """Run several live jobs in this application until their feeds end.

    If one job fails, all are stopped and the error is raised.
    """
    _run_jobs([(run, run.writer()) for run in runs], state_partitions=state_partitions)
    return runs


def live_jobs_entry(spark: SparkSession, data_dir: str, sink: str | None = None,
                    checkpoint: str | None = None, size: str = WINDOW,
                    watermarks: dict[str, str] | None = None,
                    state_partitions: int | None = None) -> DataFrame:
    """Both live jobs in one bounded run; per job, rows appended, current keys and late rows.

    ``sink`` and ``checkpoint`` are folders that get one subfolder per job (by default new ones in
    the shared state folder); ``watermarks`` gives delays by job name.
    """
    runs = []
    keys = {job: (job, *_run_key(spark, data_dir, job)) for job in TOGETHER}
    for job in TOGETHER:
        run = prepare(spark, data_dir, job, size, (watermarks or {}).get(job))
        run.sink = f"{sink}/{job}" if sink else run.sink
        run.checkpoint = f"{checkpoint}/{job}" if checkpoint else run.checkpoint
        runs.append(run)
    run_live_jobs(spark, runs, state_partitions)
    default = not (sink or checkpoint or watermarks) and size == WINDOW
    report = []
    for run in runs:
        log = changelog_of(spark, run)
        report.append((run.spec.name, log.count(), _current(spark, run).count(),
                       late_rows_of(spark, run).count()))
        if default:
            _RUNS[keys[run.spec.name]] = run
    return spark.createDataFrame(report, "job string, changelog_rows long, current_keys long, "
                                         "late_rows long")


def live_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds published continuously by one application that stops midway and resumes; the messages sent."""
    root = new_run_dir(spark, "publish")
    feeds = ("order_feed", "activity_feed", "view_feed")
    # A day of records at a time.
    replays = [FeedReplay(spark, read_table(spark, data_dir, feed), f"{root}/{feed}", step_us=24 * HOUR_US) for feed in feeds]

    def starter(outlet):
        return lambda records: start_publishing(records, outlet, f"{root}/checkpoint/{outlet.topic}", folder=f"{root}/sent/{outlet.topic}")
    pairs = [(replay, starter(outlet)) for replay, outlet in zip(replays, OUTLETS, strict=True)]
    days = max(len(replay.steps) for replay in replays)
    run_steps(pairs, stop=days // 2)
    run_steps(pairs, start=days // 2)
    sent = [spark.read.schema("topic string, source_partition int, source_offset long, value binary").parquet(f"{root}/sent/{outlet.topic}")
            for outlet in OUTLETS]
    return sent[0].union(sent[1]).union(sent[2]).withColumn("value", F.col("value").cast("string"))


def land(spark: SparkSession, data_dir: str, table: str, schema) -> str:
    """Land a feed as a typed table; the folder that holds its ``archive`` and ``quarantine``."""
    from eventide.streaming.archive import start_archive
    root = new_run_dir(spark, f"{table}-archive")
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    for _ in range(2):
        # A second start with the same checkpoint finds nothing new to land.
        records = stream_table(spark, path, BROKER_RECORD)
        for q in start_archive(records, schema, f"{root}/archive", f"{root}/quarantine",
                               f"{root}/checkpoint"):
            q.awaitTermination()
    return root


def _archive(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    fields = [f.name for f in schema.fields]
    return spark.read.parquet(f"{land(spark, data_dir, table, schema)}/archive").select(
        "partition", "offset", "record_time", *fields, "event_date")


def order_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order stream landed as a table partitioned by event date; undecodable records quarantined."""
    return _archive(spark, data_dir, "order_feed", schemas.ORDER)


def activity_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity stream landed as a table partitioned by event date."""
    return _archive(spark, data_dir, "activity_feed", schemas.ACTIVITY)


def view_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-view stream landed as a table partitioned by event date."""
    return _archive(spark, data_dir, "view_feed", schemas.PRODUCT_VIEW)


# The same results in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common. ------------------------
# Micro-batch n holds the records of the n-th non-empty UTC hour of record time;
# its watermark is the latest event time of batches before n minus the delay.

def _stepped_sql(feed: str, events: str, delay_minutes: int) -> str:
    return f"""steps AS (SELECT h, row_number() OVER (ORDER BY h) - 1 AS step FROM (
         SELECT DISTINCT date_trunc('hour', timezone('UTC', "timestamp")) AS h FROM {feed})),
     ev AS (SELECT e.*, s.step, time_bucket(INTERVAL 5 MINUTE, e."timestamp") AS w
            FROM {events} e JOIN steps s ON date_trunc('hour', e.record_time) = s.h),
     marks AS (SELECT step, max(mx) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) - INTERVAL {delay_minutes} MINUTE AS wm
               FROM (SELECT s.step, max(ev."timestamp") AS mx FROM steps s
                     LEFT JOIN ev USING (step) GROUP BY s.step)),
     kept AS (SELECT ev.* FROM ev JOIN marks USING (step)
              WHERE wm IS NULL OR w + INTERVAL 5 MINUTE > wm),
     late AS (SELECT ev.*, marks.wm FROM ev JOIN marks USING (step)
              WHERE w + INTERVAL 5 MINUTE <= wm)"""


_ORDER_STEPS = _stepped_sql("order_feed", "orders_t", 10)
_ACTIVITY_STEPS = _stepped_sql("activity_feed", "activity_t", 2)

_VIEW_STEPS = _stepped_sql("view_feed", "views_t", 10)

VIEW_SUMMARY_LIVE_SQL = f"""WITH {_VIEW_STEPS}
SELECT w AS window_start, w + INTERVAL 5 MINUTE AS window_end, category, device, count(*) AS views
FROM kept GROUP BY 1, 2, 3, 4"""

_ORDER_CHANGELOG = """per AS (SELECT step, w, category, payment_method,
                   sum(CAST(amount AS DECIMAL(38, 6))) AS rev, count(*) AS n
            FROM kept GROUP BY 1, 2, 3, 4),
     changelog AS (SELECT step AS batch_id, w AS window_start,
                   w + INTERVAL 5 MINUTE AS window_end, category, payment_method,
                   CAST(sum(rev) OVER k AS DOUBLE) AS total_revenue,
                   CAST(sum(n) OVER k AS BIGINT) AS order_count
            FROM per WINDOW k AS (PARTITION BY w, category, payment_method ORDER BY step))"""

_ACTIVITY_CHANGELOG = """per AS (SELECT step, w, user_id, device, location, count(*) AS n,
                   min("timestamp") AS a, max("timestamp") AS b
            FROM kept GROUP BY 1, 2, 3, 4, 5),
     changelog AS (SELECT batch_id, window_start, window_end, user_id, device, location,
                   event_count, session_start, session_end,
                   CAST(floor(epoch_us(session_end) / 1000000.0)
                        - floor(epoch_us(session_start) / 1000000.0) AS BIGINT)
                     AS session_duration_seconds FROM (
              SELECT step AS batch_id, w AS window_start, w + INTERVAL 5 MINUTE AS window_end,
                     user_id, device, location, CAST(sum(n) OVER k AS BIGINT) AS event_count,
                     min(a) OVER k AS session_start, max(b) OVER k AS session_end
              FROM per WINDOW k AS (PARTITION BY w, user_id, device, location ORDER BY step)))"""

ORDER_CHANGELOG_SQL = f"WITH {_ORDER_STEPS}, {_ORDER_CHANGELOG} SELECT * FROM changelog"
ACTIVITY_CHANGELOG_SQL = f"WITH {_ACTIVITY_STEPS}, {_ACTIVITY_CHANGELOG} SELECT * FROM changelog"

_ORDER_CURRENT = """SELECT window_start, window_end, category, payment_method, total_revenue,
       order_count FROM changelog
QUALIFY row_number() OVER (PARTITION BY window_start, category, payment_method
                           ORDER BY order_count DESC) = 1"""
_ACTIVITY_CURRENT = """SELECT window_start, window_end, user_id, device, location, event_count,
       session_start, session_end, session_duration_seconds FROM changelog
QUALIFY row_number() OVER (PARTITION BY window_start, user_id, device, location
                           ORDER BY event_count DESC) = 1"""

LIVE_ORDER_REVENUE_SQL = f"WITH {_ORDER_STEPS}, {_ORDER_CHANGELOG} {_ORDER_CURRENT}"
LIVE_USER_ACTIVITY_SQL = f"WITH {_ACTIVITY_STEPS}, {_ACTIVITY_CHANGELOG} {_ACTIVITY_CURRENT}"
ORDER_STREAM_RESUME_SQL = LIVE_ORDER_REVENUE_SQL
ACTIVITY_STREAM_RESUME_SQL = LIVE_USER_ACTIVITY_SQL

ORDER_LATE_ROWS_SQL = f"""WITH {_ORDER_STEPS}
SELECT "partition", "offset", order_id, "timestamp", record_time, w AS window_start,
       wm AS watermark FROM late"""

ACTIVITY_LATE_ROWS_SQL = f"""WITH {_ACTIVITY_STEPS}
SELECT "partition", "offset", event_id, user_id, "timestamp", record_time, w AS window_start,
       wm AS watermark FROM late"""

ORDER_LATE_CORRECTIONS_SQL = f"""WITH {_ORDER_STEPS}, {_ORDER_CHANGELOG},
     live AS ({_ORDER_CURRENT}),
     full_counts AS (SELECT w AS window_start, category, payment_method,
                     CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue,
                     count(*) AS order_count FROM ev GROUP BY 1, 2, 3),
     lost AS (SELECT w AS window_start, category, payment_method,
                     CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS missing_revenue
              FROM late GROUP BY 1, 2, 3)
SELECT f.window_start, f.category, f.payment_method,
       CAST(f.order_count - coalesce(l.order_count, 0) AS BIGINT) AS missing_orders,
       x.missing_revenue, f.total_revenue AS corrected_revenue, f.order_count AS corrected_orders
FROM full_counts f
LEFT JOIN live l ON l.window_start = f.window_start
     AND l.category IS NOT DISTINCT FROM f.category
     AND l.payment_method IS NOT DISTINCT FROM f.payment_method
LEFT JOIN lost x ON x.window_start = f.window_start
     AND x.category IS NOT DISTINCT FROM f.category
     AND x.payment_method IS NOT DISTINCT FROM f.payment_method
WHERE f.order_count > coalesce(l.order_count, 0)"""

_ARCHIVE = """SELECT "partition", "offset", record_time, {fields}, "timestamp",
       CAST("timestamp" AS DATE) AS event_date FROM {src}"""
ORDER_ARCHIVE_SQL = _ARCHIVE.format(
    fields="order_id, user_id, product_id, category, amount, payment_method", src="orders_t")
ACTIVITY_ARCHIVE_SQL = _ARCHIVE.format(
    fields="event_id, user_id, session_id, event_type, device, location", src="activity_t")
VIEW_ARCHIVE_SQL = _ARCHIVE.format(
    fields="view_id, user_id, product_id, category, device, referrer", src="views_t")


def _prefixed(sql: str, prefix: str) -> str:
    for name in ("steps", "ev", "marks", "kept", "late", "per", "changelog"):
        sql = re.sub(rf"\b{name}\b(?!\.)", prefix + name, sql)
        sql = re.sub(rf"\b{name}\.", prefix + name + ".", sql)
    return sql


_BAND = """CASE WHEN d < 0 THEN 'negative' WHEN d < 10000000 THEN 'under_10s' WHEN d < 120000000 THEN '10s_to_2m'
     WHEN d < 600000000 THEN '2m_to_10m' WHEN d < 3600000000 THEN '10m_to_1h' WHEN d < 21600000000 THEN '1h_to_6h' ELSE '6h_or_more' END"""


def _late_by_delay_sql(job: str, prefix: str, events: str) -> str:
    return f"""SELECT '{job}' AS job, {_BAND} AS band, count(*) AS late_rows,
       count(*) / (SELECT count(*) FROM {events}) AS lost_share, CAST(floor(max(over) / 1000000) AS BIGINT) AS max_overdue_seconds
FROM (SELECT epoch_us(record_time) - epoch_us("timestamp") AS d, epoch_us(wm) - epoch_us(w) - 300000000 AS over FROM {prefix}late)
GROUP BY 2"""


LATE_ROWS_BY_DELAY_SQL = (
    "WITH " + ", ".join(_prefixed(steps, prefix) for steps, prefix in
                        ((_ORDER_STEPS, "o_"), (_ACTIVITY_STEPS, "a_"), (_VIEW_STEPS, "v_"))) + " "
    + " UNION ALL ".join(_late_by_delay_sql(*args) for args in
                         (("orders", "o_", "orders_t"), ("activity", "a_", "activity_t"), ("views", "v_", "views_t"))))

LIVE_JOBS_ENTRY_SQL = (
    "WITH " + _prefixed(_ORDER_STEPS + ", " + _ORDER_CHANGELOG, "o_") + ", "
    + _prefixed(_ACTIVITY_STEPS + ", " + _ACTIVITY_CHANGELOG, "a_") + """
SELECT 'orders' AS job, (SELECT count(*) FROM o_changelog) AS changelog_rows,
       (SELECT count(*) FROM (SELECT DISTINCT window_start, category, payment_method
                              FROM o_changelog)) AS current_keys,
       (SELECT count(*) FROM o_late) AS late_rows
UNION ALL
SELECT 'activity', (SELECT count(*) FROM a_changelog),
       (SELECT count(*) FROM (SELECT DISTINCT window_start, user_id, device, location
                              FROM a_changelog)),
       (SELECT count(*) FROM a_late)""")

LIVE_CHECKOUT_ALERTS_SQL = """WITH seen AS (SELECT date_trunc('hour', record_time) AS h, "timestamp" AS a, NULL AS o FROM activity_t
              UNION ALL SELECT date_trunc('hour', record_time), NULL, "timestamp" FROM orders_t),
     hours AS (SELECT h, max(a) - INTERVAL 2 MINUTE AS a, max(o) - INTERVAL 10 MINUTE AS o FROM seen GROUP BY h),
     latest AS (SELECT h, max(a) OVER earlier AS a, max(o) OVER earlier AS o FROM hours
                WINDOW earlier AS (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     marks AS (SELECT h, CASE WHEN a IS NOT NULL AND o IS NOT NULL THEN least(a, o) END AS wm FROM latest),
     last AS (SELECT CASE WHEN max(a) IS NOT NULL AND max(o) IS NOT NULL THEN least(max(a), max(o)) END AS wm FROM hours),
     c AS (SELECT e.* FROM activity_t e JOIN marks ON h = date_trunc('hour', record_time)
           WHERE event_type = 'checkout' AND user_id IS NOT NULL AND (wm IS NULL OR "timestamp" > wm)),
     p AS (SELECT e.* FROM orders_t e JOIN marks ON h = date_trunc('hour', record_time)
           WHERE user_id IS NOT NULL AND (wm IS NULL OR "timestamp" > wm))
SELECT c."partition", c."offset", c.user_id, c.session_id, c."timestamp" AS checkout_time FROM c, last
WHERE c."timestamp" + INTERVAL 10 MINUTE <= last.wm
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = c.user_id AND p."timestamp" >= c."timestamp"
                  AND p."timestamp" <= c."timestamp" + INTERVAL 10 MINUTE)"""
