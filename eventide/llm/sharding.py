"""A reproducible shuffle into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.words import mix

ROUNDS = 6
NUMBER_BUCKETS = 4096


class Permutation:
    """A seeded permutation of ``0 .. size - 1`` that is computed, not stored, in either direction.

    A balanced Feistel network permutes the next power of four; a value that lands beyond
    ``size`` is sent through again until it falls inside (cycle walking, four passes on average
    at most), which keeps the mapping one to one.
    """

    def __init__(self, size: int, seed: int = 0):
        self.size, self.seed = size, seed
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = (np.uint64(1) << self.half) - np.uint64(1)

    def _pass(self, x: np.ndarray, backwards: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for i in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
            key = mix(np.array([self.seed * ROUNDS + i + 1], np.int64).view(np.uint64))[0]
            if backwards:
                left, right = right ^ (mix(left ^ key) & self.mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & self.mask)
        return (left << self.half) | right

    def _walk(self, values, backwards: bool) -> np.ndarray:
        x = np.asarray(values, np.int64).astype(np.uint64)
        x = self._pass(x, backwards) if len(x) else x
        while (out := np.flatnonzero(x >= np.uint64(self.size))).size:
            x[out] = self._pass(x[out], backwards)
        return x.astype(np.int64)

    def place(self, rows) -> np.ndarray:
        """The shuffled position of each row number."""
        return self._walk(rows, False)

    def row(self, positions) -> np.ndarray:
        """The row number at each shuffled position."""
        return self._walk(positions, True)


def number_rows(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows from 0 without gaps, as ``row_number``, and add their count as ``row_count``.

    The number depends on the values of ``keys`` alone, not on files or partitions. Rows are dealt
    into a fixed number of hashed buckets, ordered within each, and start where the earlier
    buckets end, so only the bucket counts are ever brought together.
    """
    row = docs.select(F.struct("*").alias("row"),
                      F.struct(*[F.col(k) for k in keys]).alias("order"),
                      F.pmod(F.xxhash64(*keys), F.lit(NUMBER_BUCKETS)).alias("bucket"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (row.groupBy("bucket").agg(F.count("*").alias("n"))
              .select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                      F.sum("n").over(Window.partitionBy()).alias("row_count")))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("order"))
    return (row.withColumn("inside", inside).join(starts, "bucket")
            .select("row", (F.col("start") + F.col("inside") - 1).alias("row_number"), "row_count"))


def shard_rows(docs: DataFrame, shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """Shuffle all rows into ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` and ``slot`` (0, 1, 2, ... within the shard); columns of these names in the
    input are replaced. A row at shuffled position ``p`` has shard ``p % shards`` and slot
    ``p // shards``, so ``Permutation(row_count, seed).row(slot * shards + shard)`` finds the row
    number at any place without reading data. The same values of ``keys`` and ``seed`` give the
    same shuffle however the input is partitioned; rows with equal keys, nulls included, are
    interchangeable. An empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(Permutation(int(total.iloc[0]), seed).place(number) if len(number) else [], dtype="int64")

    kept = [f"row.`{c}`" for c in docs.columns if c not in ("shard", "slot")]
    return (number_rows(docs, keys).withColumn("place", place("row_number", "row_count"))
            .select(*kept, (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot")))
