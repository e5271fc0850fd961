"""The daily job: key figures per day, restated when late records arrive.

Each run takes in the records received on one date. It stores what the figures need, by event
day, and then computes anew only the days that got records, from their stored rows alone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeline import utc_day
from eventide.operators import events
from eventide.operators.summaries import exact_sum
from eventide.plans import common
from eventide.plans.feeds import first_copies
from eventide.session import materialize, new_run_dir, subfolders

STORED = {"orders": "order_id string, user_id string, amount double", "visits": "session_id string", "views": "view_id string"}
COUNTS = ("orders", "buyers", "visits", "views")


def received_on(records: DataFrame, run_date: dt.date) -> DataFrame:
    """Records of one UTC date of record time, by bounds that reach the Parquet scan."""
    start = int(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc).timestamp())
    return records.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(start)))
                         & (F.col("timestamp") < F.timestamp_seconds(F.lit(start + 86_400))))


class DailyMetrics:
    """The tables of the daily job, below one folder.

    ``current`` has one row per day, ``history`` every restatement. ``store`` holds what earlier
    runs took in, by run date and event day. A run replaces only its own rows, so it can be repeated at any
    time; new run dates must follow in order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _stored(self, name: str) -> DataFrame:
        return (self.spark.read.schema(f"{STORED[name]}, received date, day date")
                .parquet(f"{self.folder}/store/{name}"))

    def _store(self, name: str, rows: DataFrame, run_date: dt.date) -> None:
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/store/{name}/received={run_date}")

    def _take_in(self, data_dir: str, run_date: dt.date) -> list[dt.date]:
        """Store the records of ``run_date``; the event days that any of them belongs to."""
        spark, day = self.spark, utc_day("timestamp").alias("day")
        feeds = {
            "orders": events.orders(received_on(common.order_feed(spark, data_dir), run_date), with_record_time=True)
            .select("order_id", "user_id", "amount", "record_time", "partition", "offset", day),
            "visits": events.activity(received_on(common.activity_feed(spark, data_dir), run_date)).select("session_id", day).distinct(),
            "views": events.views(received_on(common.view_feed(spark, data_dir), run_date)).select("view_id", day).distinct()}
        days: set[dt.date] = set()
        for name, rows in feeds.items():
            rows = materialize(rows)
            days |= {row.day for row in rows.select("day").distinct().collect()}
            if name == "orders":
                # A resent order counts by its first record, which may have come on an earlier date.
                rows = first_copies(rows, "order_id").select("order_id", "user_id", "amount", "day")
                if subfolders(spark, f"{self.folder}/store/orders"):
                    known = self._stored("orders").where(F.col("received") < F.lit(run_date)).select("order_id")
                    rows = rows.join(known, "order_id", "left_anti")
            self._store(name, rows, run_date)
        return sorted(days)

    def run(self, data_dir: str, run_date: dt.date) -> None:
        """Take in the records received on ``run_date`` and restate the days that they belong to."""
        days = self._take_in(data_dir, run_date)
        if not days:
            return

        def of(name: str, *figures) -> DataFrame:
            rows = self._stored(name).where((F.col("received") <= F.lit(run_date)) & F.col("day").isin(days))
            return rows.groupBy("day").agg(*figures)
        parts = [self.spark.createDataFrame([(d,) for d in days], "day date"),
                 of("orders", F.count(F.lit(1)).alias("orders"), exact_sum("amount").alias("revenue"), F.count_distinct("user_id").alias("buyers")),
                 of("visits", F.count_distinct("session_id").alias("visits")),
                 of("views", F.count_distinct("view_id").alias("views"))]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        figures = rows.groupBy("day").agg(F.max("revenue").alias("revenue"),
                                          *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in COUNTS])
        figures.select("day", "orders", "revenue", "buyers", "visits", "views").coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/history/run_date={run_date}")
        # The latest run date has the last word on a day, also when an earlier run is repeated.
        latest = self.history().where(F.col("day").isin(days)).groupBy("day").agg(
            F.max(F.struct("run_date", "orders", "revenue", "buyers", "visits", "views")).alias("row"))
        (latest.select("row.*", "day").coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{self.folder}/current"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema("run_date date, day date, orders long, revenue double, buyers long, visits long, views long").parquet(
            f"{self.folder}/{name}")

    def history(self) -> DataFrame:
        """One row per run date and day that the run restated."""
        return self._table("history").select("run_date", "day", "orders", "revenue", "buyers", "visits", "views")

    def current(self) -> DataFrame:
        """The latest figures of each day, with the run date they come from."""
        return self._table("current").select("day", "orders", "revenue", "buyers", "visits", "views", "run_date")


def record_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """UTC dates on which any feed received records."""
    feeds = [f(spark, data_dir).select(utc_day("timestamp").alias("d")) for f in (common.order_feed, common.activity_feed, common.view_feed)]
    return sorted(row.d for row in reduce(DataFrame.union, feeds).distinct().collect())


def daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key figures per day as each day's run stated them: orders, revenue, buyers, visits, views."""
    job = DailyMetrics(spark, new_run_dir(spark, "daily-metrics"))
    for run_date in record_dates(spark, data_dir):
        job.run(data_dir, run_date)
    return job.history()


# The same in DuckDB SQL, over DECODED_FEEDS_SQL from plans.common: a full recount for each run date.
DAILY_METRICS_REFRESH_SQL = """WITH firsts AS (SELECT * FROM orders_t
       QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY record_time, "partition", "offset") = 1),
     touched AS (SELECT DISTINCT CAST(record_time AS DATE) AS run_date, CAST("timestamp" AS DATE) AS day FROM (
         SELECT record_time, "timestamp" FROM orders_t UNION ALL SELECT record_time, "timestamp" FROM activity_t
         UNION ALL SELECT record_time, "timestamp" FROM views_t)),
     o AS (SELECT t.run_date, t.day, count(*) AS orders, CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue,
                  count(DISTINCT user_id) AS buyers
           FROM touched t JOIN firsts f ON CAST(f."timestamp" AS DATE) = t.day AND CAST(f.record_time AS DATE) <= t.run_date GROUP BY 1, 2),
     a AS (SELECT t.run_date, t.day, count(DISTINCT session_id) AS visits
           FROM touched t JOIN activity_t f ON CAST(f."timestamp" AS DATE) = t.day AND CAST(f.record_time AS DATE) <= t.run_date GROUP BY 1, 2),
     v AS (SELECT t.run_date, t.day, count(DISTINCT view_id) AS views
           FROM touched t JOIN views_t f ON CAST(f."timestamp" AS DATE) = t.day AND CAST(f.record_time AS DATE) <= t.run_date GROUP BY 1, 2)
SELECT run_date, day, coalesce(orders, 0) AS orders, revenue, coalesce(buyers, 0) AS buyers, coalesce(visits, 0) AS visits, coalesce(views, 0) AS views
FROM touched LEFT JOIN o USING (run_date, day) LEFT JOIN a USING (run_date, day) LEFT JOIN v USING (run_date, day)"""
