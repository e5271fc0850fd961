"""Command-line entry: run the live jobs in one application.

    spark-submit -m eventide.streaming.app --servers broker:9092 \
        --checkpoint hdfs:///shared/eventide/live --sink-jdbc-url jdbc:postgresql://db/shop \
        --sink-user shop --sink-password-env SINK_PASSWORD [--bounded]

Connection settings and checkpoint paths are arguments (the password is read
from the named environment variable). Without ``--bounded`` the jobs run
until stopped; with it each stops after the data present at start. If one
job fails, all are stopped and the run fails. ``--jobs`` picks them: the order and activity
summaries by default, also ``views`` and ``visits``. ``--late-folder`` keeps the rows that the
summaries drop as late.
"""

from __future__ import annotations

import argparse
import os

from eventide.session import build_session
from eventide.sources.feeds import read_topic, read_topic_range
from eventide.streaming.jobs import ACTIVITY, JOBS, ORDERS, run_together, start_job
from eventide.streaming.late import LateRowWriter, batch_by_batch, in_turn
from eventide.streaming.sinks import SummaryAppender

TABLES = {"orders": "realtime_order_summary", "activity": "user_activity_summary",
          "views": "product_view_summary", "visits": "user_visits"}


def parse_args(argv=None):
    p = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    p.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    p.add_argument("--checkpoint", required=True, help="shared folder for job checkpoints")
    p.add_argument("--jobs", nargs="+", choices=sorted(JOBS), default=["orders", "activity"])
    p.add_argument("--orders-topic", default="orders")
    p.add_argument("--activity-topic", default="userActivity")
    p.add_argument("--views-topic", default="productViews")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--window", default="5 minutes", help="window of the summaries")
    p.add_argument("--orders-watermark", default=ORDERS.watermark)
    p.add_argument("--activity-watermark", default=ACTIVITY.watermark)
    p.add_argument("--sink-folder", help="Parquet folder holding one table per job")
    p.add_argument("--late-folder", help="Parquet folder for the rows each summary drops as late")
    p.add_argument("--sink-jdbc-url")
    p.add_argument("--sink-user")
    p.add_argument("--sink-password-env", help="environment variable holding the password")
    p.add_argument("--sink-driver", default="org.postgresql.Driver")
    p.add_argument("--sink-partitions", type=int, default=1)
    p.add_argument("--preview", action="store_true",
                   help="print each batch: 5 rows for orders, 20 for activity")
    p.add_argument("--preview-rows", type=int, help="rows to print per batch for both jobs")
    p.add_argument("--bounded", action="store_true", help="stop after the data present at start")
    p.add_argument("--state-partitions", type=int)
    p.add_argument("--rocksdb-state", action="store_true", help="keep streaming state in RocksDB")
    return p.parse_args(argv)


PREVIEW_ROWS = {"orders": 5, "activity": 20, "views": 20, "visits": 20}


def preview_rows(args, job: str) -> int:
    if args.preview_rows is not None:
        return args.preview_rows
    return PREVIEW_ROWS[job] if args.preview else 0


def writer_for(args, job: str, schema) -> SummaryAppender:
    if args.sink_jdbc_url:
        jdbc = {"url": args.sink_jdbc_url, "dbtable": TABLES[job], "driver": args.sink_driver}
        if args.sink_user:
            jdbc["user"] = args.sink_user
        if args.sink_password_env:
            jdbc["password"] = os.environ[args.sink_password_env]
        return SummaryAppender(schema, jdbc=jdbc, preview_rows=preview_rows(args, job),
                               jdbc_partitions=args.sink_partitions)
    if not args.sink_folder:
        raise SystemExit("give --sink-jdbc-url or --sink-folder")
    return SummaryAppender(schema, target=f"{args.sink_folder.rstrip('/')}/{TABLES[job]}",
                           preview_rows=preview_rows(args, job))


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session("eventide-live", rocksdb_state=args.rocksdb_state)
    topics = {"orders": args.orders_topic, "activity": args.activity_topic,
              "views": args.views_topic, "visits": args.activity_topic}
    watermarks = {"orders": args.orders_watermark, "activity": args.activity_watermark}

    def starter(name):
        spec, topic = JOBS[name], topics[name]
        checkpoint = f"{args.checkpoint.rstrip('/')}/{name}"
        size = args.window if spec.output_mode == "update" else None
        writer = writer_for(args, name, spec.schema)
        if args.late_folder and spec.output_mode == "update":
            writer = in_turn(writer, LateRowWriter(
                spec, checkpoint, f"{args.late_folder.rstrip('/')}/{name}",
                batch_by_batch(lambda start, end: read_topic_range(spark, args.servers, topic, start, end)), size))

        def start():
            records = read_topic(spark, args.servers, topic, args.starting_offsets,
                                 args.max_offsets_per_trigger)
            return start_job(spec, records, writer, checkpoint, size=size, watermark=watermarks.get(name),
                             available_now=args.bounded, query_name=f"live_{name}",
                             state_partitions=args.state_partitions)
        return start

    run_together(spark, [starter(name) for name in args.jobs])


if __name__ == "__main__":
    main()
