"""Top-k with ties, and bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

# Largest lookup table broadcast to every task; anything bigger is joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast only when its row count is proven small."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def rank_within(df: DataFrame, group: list[str], measure: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows of the group with strictly larger ``measure``) is <= k.

    For grouped rankings over already aggregated rows (a group holds one row
    per distinct key, e.g. the locations of one day).
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def global_top_k(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Global top-k with ties kept, without sorting all rows in one task.

    The k-th largest value is found with a distributed take-ordered; rows at
    or above it are kept, and ranks come from the (at most k) distinct values
    among them.
    """
    df = materialize(df)
    top = df.filter(F.col(measure).isNotNull()).orderBy(F.col(measure).desc()).limit(k)
    threshold = top.agg(F.min(measure)).first()[0]
    if threshold is None:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    kept = df.filter(F.col(measure) >= F.lit(threshold))
    levels = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn(
        "rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return kept.join(F.broadcast(levels), measure)
