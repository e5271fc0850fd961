"""Reading the live jobs' appended changelogs, and their late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.quality import delay_band


def current_values(changelog: DataFrame, keys: tuple[str, ...], count_column: str) -> DataFrame:
    """Latest row per key: the one with the largest count.

    A key's count grows with every micro-batch that touches it, so the
    largest count is the latest value; a replayed write only repeats a row,
    and identical rows collapse. Null key parts group like any value. This is
    a plain aggregate, combined map-side.
    """
    cols = changelog.columns
    best = F.max_by(F.struct(*cols), F.col(count_column)).alias("_row")
    return changelog.groupBy(*keys).agg(best).select(*[F.col(f"_row.{c}").alias(c)
                                                      for c in cols])


def late_rows(events: DataFrame, watermarks: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Events whose window had closed when their micro-batch ran.

    ``events`` carries ``step_index`` (the micro-batch) and ``timestamp``;
    ``watermarks`` has one row per step: ``step_index``, ``watermark``. A row
    is late when its window end is at or before the batch's watermark; a row
    older than the watermark whose window is still open is not late.
    """
    w = F.window("timestamp", size)
    return (events.join(F.broadcast(watermarks), "step_index")
            .withColumn("window_start", w.start)
            .filter(w.end <= F.col("watermark")))


def late_by_delay(late: DataFrame, total: int) -> DataFrame:
    """Dropped rows per band of arrival delay, as counts and as a share of ``total`` rows.

    ``max_overdue_seconds`` tells how much longer a watermark delay would have to be to keep the
    whole band (plus one second). ``late`` has ``timestamp, record_time, window_end, watermark``.
    """
    delay = F.unix_micros("record_time") - F.unix_micros("timestamp")
    overdue = F.unix_micros("watermark") - F.unix_micros("window_end")
    return (late.groupBy(delay_band(delay).alias("band"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(overdue).alias("overdue"))
            .select("band", "late_rows", (F.col("late_rows") / F.lit(float(total))).alias("lost_share"),
                    F.floor(F.col("overdue") / 1_000_000).cast("long").alias("max_overdue_seconds")))
