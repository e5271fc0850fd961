"""Writers for summary tables, usable from batch code and from foreachBatch.

A summary table is keyless: the live jobs append a changelog (the cumulative
value of every group a micro-batch touched), and readers reduce it to current
values. A keyed variant merges each batch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.summaries import conform
from eventide.session import subfolders


BATCH_FOLDER = "write_batch"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table (``overwrite`` replaces an earlier one)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A summary table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return conform(spark.read.schema(schema).parquet(path), schema)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def jdbc_column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` text derived from an output schema.

    Strings are left to the database's own text type (unbounded, so long
    values and nulls always fit); the other columns get the matching SQL type.
    """
    names = {T.DoubleType: "DOUBLE", T.LongType: "BIGINT", T.IntegerType: "INTEGER",
             T.TimestampType: "TIMESTAMP"}
    return ", ".join(f"{f.name} {names[type(f.dataType)]}" for f in schema.fields
                     if type(f.dataType) in names)


class SummaryAppender:
    """foreachBatch writer that appends each micro-batch to a summary table.

    The batch is persisted and counted once, an empty batch writes nothing,
    and a failed write raises so that the query stops and a restart replays
    the batch from its checkpoint. With ``preview_rows`` the first rows are
    printed untruncated for operators (without changing what is written).

    ``target`` is a Parquet folder, or ``jdbc`` options (url, dbtable, user,
    password, driver); the JDBC table is created from the schema's types when
    it does not exist.
    """

    def __init__(self, schema: T.StructType, target: str | None = None,
                 jdbc: dict[str, str] | None = None, preview_rows: int = 0,
                 jdbc_partitions: int = 1):
        if (target is None) == (jdbc is None):
            raise ValueError("give exactly one of target or jdbc")
        self.schema, self.target, self.jdbc = schema, target, jdbc
        self.preview_rows, self.jdbc_partitions = preview_rows, jdbc_partitions
        self.written: list[tuple[int, int]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = conform(batch, self.schema).persist()
        try:
            n = out.count()
            if self.preview_rows:
                print(f"batch {batch_id}: {n} rows")
                out.show(self.preview_rows, truncate=False)
            if n == 0:
                return
            if self.jdbc is not None:
                (out.write.format("jdbc").options(**self.jdbc)
                 .option("numPartitions", str(self.jdbc_partitions))
                 .option("createTableColumnTypes", jdbc_column_types(self.schema))
                 .mode("append").save())
            else:
                # A folder for each batch: one that is delivered again replaces itself.
                out.write.mode("overwrite").parquet(f"{self.target}/{BATCH_FOLDER}={batch_id}")
            self.written.append((batch_id, n))
        finally:
            out.unpersist()


def preview(batch: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows of a batch, for display; the batch itself is untouched."""
    return batch.limit(n)


class KeyedMerger:
    """foreachBatch writer that keeps one current row per key in a Parquet table.

    Each batch's changed groups replace rows with the same key (a null key
    part matches null) and new keys are inserted. The open part of the table
    is versioned: batch ``b`` writes ``<target>/open/v=<b>`` from version
    ``b-1`` plus the batch, and a replayed batch rewrites the same version,
    so replays change nothing. Readers take the highest version.

    With ``closed_after`` (at least the job's watermark delay plus its window
    size), rows whose window ended that long before the latest window can no
    longer change; each batch moves them to ``<target>/closed/batch=<b>``,
    written once per batch (a replay rewrites the same folder). A batch then
    rewrites only the open windows instead of the whole table.
    """

    def __init__(self, schema: T.StructType, keys: tuple[str, ...], target: str,
                 closed_after: dt.timedelta | None = None, time_column: str = "window_end"):
        self.schema, self.keys, self.target = schema, keys, target.rstrip("/")
        self.closed_after, self.time_column = closed_after, time_column
        #: Finished versions of the open part, listed once, and the latest window of those that were needed.
        self.versions: set[int] | None = None
        self.newest: dict[int, dt.datetime] = {}

    def _batches(self, spark: SparkSession, part: str) -> list[int]:
        """Batches with a finished folder in ``part`` of the table, also from earlier applications."""
        return sorted(int(name.partition("=")[2]) for name in subfolders(spark, f"{self.target}/{part}"))

    def _open(self, spark: SparkSession, version: int) -> DataFrame:
        return conform(spark.read.schema(self.schema).parquet(f"{self.target}/open/v={version}"), self.schema)

    def current(self, spark: SparkSession) -> DataFrame:
        parts = []
        versions = self._batches(spark, "open")
        if versions:
            parts.append(self._open(spark, versions[-1]))
        # Rows closed by a batch whose open part isn't written yet still stand in the version before.
        closed = [b for b in self._batches(spark, "closed") if versions and b <= versions[-1]]
        if closed:
            parts.append(conform(spark.read.schema(self.schema).parquet(
                *[f"{self.target}/closed/batch={b}" for b in closed]), self.schema))
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _newest(self, spark: SparkSession, version: int):
        """The latest window of the open rows of a version; looked up only for one of an earlier application."""
        if version not in self.newest:
            self.newest[version] = self._open(spark, version).agg(F.max(self.time_column)).first()[0]
        return self.newest[version]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = conform(batch, self.schema).persist()
        merged = None
        try:
            rows, latest = changed.agg(F.count(F.lit(1)), F.max(self.time_column)).first()
            if rows == 0:
                return
            if self.versions is None:
                self.versions = set(self._batches(spark, "open"))
            merged, before = changed, max((v for v in self.versions if v < batch_id), default=None)
            if before is not None:
                prev = self._open(spark, before)
                match = [prev[k].eqNullSafe(changed[k]) for k in self.keys]
                merged = prev.join(changed.select(*self.keys), match, "left_anti").unionByName(changed).persist()
            still_open = merged
            if self.closed_after is not None:
                if before is not None:
                    latest = max((t for t in (latest, self._newest(spark, before)) if t is not None), default=None)
                edge = F.lit(latest - self.closed_after)
                done = merged.filter(F.col(self.time_column) <= edge)
                done.write.mode("overwrite").parquet(f"{self.target}/closed/batch={batch_id}")
                still_open = merged.filter(F.col(self.time_column) > edge)
            still_open.write.mode("overwrite").parquet(f"{self.target}/open/v={batch_id}")
            self.versions.add(batch_id)
            self.newest[batch_id] = latest
        finally:
            changed.unpersist()
            if merged is not None:
                merged.unpersist()


def reset_table(spark: SparkSession, schema: T.StructType, target: str | None = None,
                jdbc: dict[str, str] | None = None) -> None:
    """Replace a summary table with an empty one of ``schema`` (Parquet folder or JDBC)."""
    empty = spark.createDataFrame([], schema)
    if jdbc is not None:
        (empty.write.format("jdbc").options(**jdbc)
         .option("createTableColumnTypes", jdbc_column_types(schema))
         .mode("overwrite").save())
    elif target is not None:
        empty.write.mode("overwrite").parquet(target)
    else:
        raise ValueError("give target or jdbc")
