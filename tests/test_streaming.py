"""Live jobs replayed hour by hour: changelog, late rows, resume and sinks."""

import datetime as dt
import json

import pytest
from broker_rows import feed
from pyspark.sql import functions as F

from eventide import schemas
from eventide.operators.changelog import current_values
from eventide.plans import live
from eventide.session import new_run_dir
from eventide.sources.replay import FeedReplay
from eventide.streaming.jobs import ORDERS
from eventide.streaming.late import at_once
from eventide.streaming.sinks import KeyedMerger, SummaryAppender, jdbc_column_types

# Orders made up for the test: (record hour, key, amount, event time).
STEPPED = [(0, "A", 10.0, "10:01:00"), (0, "A", 20.5, "10:04:59.999999"), (0, "A", 5.0, "10:05:00"),
           (1, "A", 4.5, "10:02:00"), (1, "B", 7.0, "10:16:00"),
           (2, "A", 100.0, "10:03:00"), (2, "A", 1.0, "10:05:30"),
           (3, "A", 1000.0, "10:03:30")]


def stepped_feed(spark):
    payloads, times = [], []
    for i, (hour, key, amount, t) in enumerate(STEPPED):
        payloads.append(json.dumps({"order_id": f"o{i}", "category": key, "payment_method": "card",
                                    "amount": amount, "timestamp": f"2024-01-01T{t}Z"}))
        times.append(dt.datetime(2024, 1, 1, 11 + hour, 0, i))
    return feed(spark, payloads, record_times=times)


def new_run(spark, records):
    root = new_run_dir(spark, "test-live")
    return live.LiveRun(ORDERS, FeedReplay(spark, records, root), f"{root}/summary",
                        f"{root}/checkpoint", watermark="10 minutes")


def T(s):
    return dt.datetime.fromisoformat("2024-01-01T" + s)


@pytest.fixture(scope="module")
def stepped_run(spark):
    return live.replay_job(spark, new_run(spark, stepped_feed(spark)))


def test_changelog_rows_per_batch(spark, stepped_run):
    log = {(r.batch_id, r.window_start, r.category): (r.total_revenue, r.order_count)
           for r in live.changelog_of(spark, stepped_run).collect()}
    assert log == {(0, T("10:00:00"), "A"): (30.5, 2), (0, T("10:05:00"), "A"): (5.0, 1),
                   (1, T("10:00:00"), "A"): (35.0, 3), (1, T("10:15:00"), "B"): (7.0, 1),
                   (2, T("10:05:00"), "A"): (6.0, 2)}


def test_late_rows_and_engine_watermark(spark, stepped_run):
    late = live.late_rows_of(spark, stepped_run).collect()
    assert sorted(r.amount for r in late) == [100.0, 1000.0]
    assert {r.watermark for r in late} == {T("10:06:00")}
    written = live.late_table(spark, stepped_run).collect()
    assert [(r.timestamp, r.watermark) for r in written] == [(r.timestamp, r.watermark) for r in late]


def test_a_summary_runs_one_batch_for_each_step(spark, stepped_run):
    assert stepped_run.batch_steps == {0: 0, 1: 1, 2: 2, 3: 3}
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in stepped_run.progress} == {1}


def test_a_failed_side_table_fails_the_batch(spark, stepped_run):
    done = []

    def fail(batch, batch_id):
        raise OSError("disk full")
    with pytest.raises(OSError, match="disk full"):
        at_once(lambda batch, batch_id: done.append(batch_id), fail)(spark.range(1), 7)
    assert done == [7]
    # The engine's own watermark (milliseconds) for the batches of steps 2 and 3.
    marks = [p["eventTime"].get("watermark") for p in stepped_run.progress
             if p["numInputRows"] > 0]
    assert marks[2] == marks[3] == "2024-01-01T10:06:00.000Z"


def test_resume_equals_uninterrupted(spark, stepped_run):
    run = new_run(spark, stepped_feed(spark))
    live.replay_job(spark, run, stop=2)
    live.replay_job(spark, run, start=2)
    keys, count = ORDERS.keys, ORDERS.count_column
    a = current_values(live.changelog_of(spark, run).drop("batch_id"), keys, count).collect()
    b = current_values(live.changelog_of(spark, stepped_run).drop("batch_id"), keys,
                       count).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(run.batch_steps.values()) == [0, 1, 2, 3]


def test_current_values_absorb_replayed_rows(spark, stepped_run):
    log = live.changelog_of(spark, stepped_run)
    twice = log.unionByName(log.filter(F.col("batch_id") == 1)).drop("batch_id")
    cur = {(r.window_start, r.category): r.order_count
           for r in current_values(twice, ORDERS.keys, ORDERS.count_column).collect()}
    assert cur == {(T("10:00:00"), "A"): 3, (T("10:05:00"), "A"): 2, (T("10:15:00"), "B"): 1}


def test_changelog_of_one_step_reads_only_its_batch(spark, stepped_run):
    whole, found = live.changelog_of(spark, stepped_run), 0
    for step in range(len(stepped_run.replay.steps)):
        rows = live.changelog_of(spark, stepped_run, step)
        assert len({f.rsplit("/", 2)[1] for f in rows.inputFiles()}) <= 1
        assert sorted(map(str, rows.collect())) == sorted(map(str, whole.filter(F.col("batch_id") == step).collect()))
        found += rows.count()
    assert found == whole.count() > 0


def _summary_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_SUMMARY)


def test_appender_skips_empty_and_raises_on_failure(spark, tmp_path):
    target = str(tmp_path / "summary")
    writer = SummaryAppender(schemas.ORDER_SUMMARY, target=target)
    writer(_summary_rows(spark, []), 0)
    assert writer.written == [] and not (tmp_path / "summary").exists()
    row = (T("10:00:00"), T("10:05:00"), "A", "card", 1.0, 1)
    writer(_summary_rows(spark, [row]), 1)
    assert spark.read.parquet(target).count() == 1
    blocked = tmp_path / "file"
    blocked.write_text("not a folder")
    with pytest.raises(Exception):
        SummaryAppender(schemas.ORDER_SUMMARY, target=str(blocked))(_summary_rows(spark, [row]), 2)


def test_appender_creates_jdbc_table_from_schema(spark):
    url = "jdbc:derby:memory:eventide_sink;create=true"
    opts = {"url": url, "dbtable": "realtime_order_summary",
            "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    writer = SummaryAppender(schemas.ORDER_SUMMARY, jdbc=opts)
    row = (T("10:00:00"), T("10:05:00"), "A", None, 1.5, 2)
    writer(_summary_rows(spark, [row]), 0)
    writer(_summary_rows(spark, []), 1)
    writer(_summary_rows(spark, [row]), 2)
    back = spark.read.format("jdbc").options(**opts).load().collect()
    assert len(back) == 2 and back[0]["total_revenue"] == 1.5 and back[0]["payment_method"] is None
    assert "order_count BIGINT" in jdbc_column_types(schemas.ORDER_SUMMARY)


def test_keyed_merge_replaces_and_survives_replays(spark, tmp_path):
    merger = KeyedMerger(schemas.ORDER_SUMMARY, schemas.ORDER_SUMMARY_KEYS, str(tmp_path / "k"))
    a1 = (T("10:00:00"), T("10:05:00"), "A", None, 1.0, 1)
    a2 = (T("10:00:00"), T("10:05:00"), "A", None, 3.0, 2)
    b1 = (T("10:05:00"), T("10:10:00"), "B", "card", 2.0, 1)
    merger(_summary_rows(spark, [a1]), 0)
    merger(_summary_rows(spark, [b1]), 1)
    merger(_summary_rows(spark, [a2]), 2)
    merger(_summary_rows(spark, [b1]), 1)
    merger(_summary_rows(spark, [a2]), 2)
    got = sorted(tuple(r) for r in merger.current(spark).collect())
    assert got == sorted([a2, b1])


def test_keyed_merge_runs_few_jobs_for_a_batch(spark, tmp_path):
    merger = KeyedMerger(schemas.ORDER_SUMMARY, schemas.ORDER_SUMMARY_KEYS, str(tmp_path / "k"), closed_after=dt.timedelta(minutes=15))
    row = (T("10:00:00"), T("10:05:00"), "A", None, 1.0, 1)
    merger(_summary_rows(spark, [row]), 0)
    context = spark.sparkContext
    context.setJobGroup("merge", "one batch")
    try:
        merger(_summary_rows(spark, [row]), 1)
        jobs = len(context.statusTracker().getJobIdsForGroup("merge"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs <= 7, jobs


def test_reset_replaces_table_with_empty_one(spark, tmp_path):
    from eventide.streaming.sinks import reset_table
    opts = {"url": "jdbc:derby:memory:eventide_reset;create=true", "dbtable": "user_activity_summary",
            "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    row = (T("10:00:00"), T("10:05:00"), "7", "mobile", "X", 2, T("10:00:01"), T("10:00:09"), 8)
    SummaryAppender(schemas.ACTIVITY_SUMMARY, jdbc=opts)(
        spark.createDataFrame([row], schemas.ACTIVITY_SUMMARY), 0)
    assert spark.read.format("jdbc").options(**opts).load().count() == 1
    reset_table(spark, schemas.ACTIVITY_SUMMARY, jdbc=opts)
    back = spark.read.format("jdbc").options(**opts).load()
    assert back.count() == 0 and len(back.columns) == 9
    folder = str(tmp_path / "t")
    reset_table(spark, schemas.ORDER_SUMMARY, target=folder)
    assert spark.read.parquet(folder).columns == [f.name for f in schemas.ORDER_SUMMARY.fields]


def test_run_together_over_file_streams(spark, tmp_path):
    from eventide.streaming.jobs import ACTIVITY, run_together, start_job
    src = str(tmp_path / "feed")
    stepped_feed(spark).write.parquet(src)
    outs = {}

    def starter(spec):
        def start():
            records = spark.readStream.schema(schemas.BROKER_RECORD).parquet(src)
            w = SummaryAppender(spec.schema, target=str(tmp_path / spec.name))
            outs[spec.name] = w
            return start_job(spec, records, w, str(tmp_path / f"ck-{spec.name}"),
                             available_now=True)
        return start

    queries = run_together(spark, [starter(ORDERS), starter(ACTIVITY)])
    assert all(not q.isActive for q in queries)
    assert spark.read.parquet(str(tmp_path / "orders")).count() == 3
    # Order payloads decode under the activity schema to a time and null keys.
    assert outs["activity"].written == [(0, 3)]


def test_app_arguments():
    from eventide.streaming.app import parse_args
    a = parse_args(["--servers", "b:9092", "--checkpoint", "/shared/ck", "--sink-folder", "/out",
                    "--bounded"])
    assert a.bounded and a.orders_watermark == "10 minutes" and a.activity_watermark == "2 minutes"
    from eventide.streaming.app import preview_rows
    shown = parse_args(["--servers", "b", "--checkpoint", "/c", "--sink-folder", "/o", "--preview"])
    assert (preview_rows(shown, "orders"), preview_rows(shown, "activity")) == (5, 20)


def test_keyed_merge_moves_closed_windows_out(spark, tmp_path):
    merger = KeyedMerger(schemas.ORDER_SUMMARY, schemas.ORDER_SUMMARY_KEYS, str(tmp_path / "k"),
                         closed_after=dt.timedelta(minutes=15))
    def row(start, key, rev, n):
        s = T(start)
        return (s, s + dt.timedelta(minutes=5), key, "card", rev, n)
    batches = [[row("10:00:00", "A", 1.0, 1)], [row("10:00:00", "A", 3.0, 2),
                                                row("10:05:00", "B", 1.0, 1)],
               [row("10:30:00", "A", 5.0, 1)], [row("10:35:00", "B", 2.0, 1)]]
    for i, rows in enumerate(batches):
        merger(_summary_rows(spark, rows), i)
    merger(_summary_rows(spark, batches[2]), 2)
    merger(_summary_rows(spark, batches[3]), 3)
    got = sorted(tuple(r) for r in merger.current(spark).collect())
    assert got == sorted([row("10:00:00", "A", 3.0, 2), row("10:05:00", "B", 1.0, 1),
                          row("10:30:00", "A", 5.0, 1), row("10:35:00", "B", 2.0, 1)])
    opened = spark.read.parquet(str(tmp_path / "k" / "open" / "v=3")).count()
    assert opened == 2


def test_archive_streams_a_folder_table_once(spark, tmp_path):
    from eventide.sources.feeds import stream_table
    from eventide.streaming.archive import start_archive
    src = str(tmp_path / "order_feed.parquet")
    stepped_feed(spark).repartition(3).write.parquet(src)
    for _ in range(2):
        records = stream_table(spark, src, schemas.BROKER_RECORD)
        for q in start_archive(records, schemas.ORDER, str(tmp_path / "a"), str(tmp_path / "q"),
                               str(tmp_path / "ck")):
            q.awaitTermination()
    archive = spark.read.parquet(str(tmp_path / "a"))
    assert archive.count() == len(STEPPED)
    assert archive.select("partition", "offset").distinct().count() == len(STEPPED)
    assert set(r.event_date.isoformat() for r in archive.select("event_date").collect()) == {
        "2024-01-01"}


def test_a_summary_never_waits_between_steps(spark):
    run = new_run(spark, stepped_feed(spark))
    seen, write = [], run.writer()

    def writer(batch, batch_id):
        seen.append((batch_id, sorted(run.replay.in_view)))
        write(batch, batch_id)
    live.replay_job(spark, run, writer=writer)
    # While a batch runs, the next step is in view already and the one before is put away.
    assert seen == [(0, [0, 1]), (1, [1, 2]), (2, [2, 3]), (3, [3])]
    assert run.batch_steps == {0: 0, 1: 1, 2: 2, 3: 3} and not run.replay.in_view


def test_a_failed_batch_is_repeated_with_its_late_rows(spark, stepped_run):
    run = new_run(spark, stepped_feed(spark))
    write = run.writer()

    def failing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 2:
            raise OSError("made up for the test")
    with pytest.raises(Exception, match="made up for the test"):
        live.replay_job(spark, run, writer=failing)
    live.replay_job(spark, run, start=2)
    assert sorted(map(tuple, live.changelog_of(spark, run).collect())) == sorted(map(tuple, live.changelog_of(spark, stepped_run).collect()))
    assert sorted(live.late_table(spark, run).collect()) == sorted(live.late_table(spark, stepped_run).collect())


def test_a_replay_uses_light_settings_and_restores_them(spark):
    # The log of a source follows the session that reads it, a persisted batch the session of its query.
    manager, scan = "spark.sql.streaming.checkpointFileManagerClass", "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before, seen = (spark.conf.get(manager, None), spark.conf.get(scan)), []

    def write(batch, batch_id):
        batch.count()
        seen.append((spark.conf.get(manager, ""), batch.sparkSession.conf.get(scan)))
    live.replay_job(spark, new_run(spark, stepped_feed(spark)), writer=write)
    assert seen and {(name.rpartition(".")[2], value) for name, value in seen} == {("FileSystemBasedCheckpointFileManager", "false")}
    assert (spark.conf.get(manager, None), spark.conf.get(scan)) == before
