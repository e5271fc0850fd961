"""Links between near-equal embeddings, found by cross-polytope hashing.

A vector is turned by fast pseudo-random Hadamard rotations; the axis it then lies closest to,
with its sign, is one part of its hash. Vectors at a small angle mostly agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored
from eventide.llm.words import mix

TABLES, PARTS = 16, 3
#: A vector also enters the bucket of its least certain part's second choice.
BUCKETS_EACH = 2
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width, half = len(x), x.shape[1], 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """64-bit keys of the buckets of each vector, shaped (vectors, tables, buckets each)."""
    n, length = vectors.shape
    width = 1 << max(1, (length - 1).bit_length())
    padded = np.zeros((n, width), np.float32)
    padded[:, :length] = vectors
    signs = np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, PARTS, 3, width)).astype(np.float32)
    keys = np.empty((n, TABLES, BUCKETS_EACH), np.uint64)
    rows = np.arange(n)
    for t in range(TABLES):
        best, second, doubt = np.empty((3, PARTS, n))
        for p in range(PARTS):
            x = padded
            for turn in signs[t, p]:
                x = hadamard(x * turn)
            size = np.abs(x)
            first = size.argmax(axis=1)
            top = size[rows, first]
            size[rows, first] = -1
            other = size.argmax(axis=1)
            best[p] = first * 2 + (x[rows, first] < 0)
            second[p] = other * 2 + (x[rows, other] < 0)
            doubt[p] = (top - size[rows, other]) / np.maximum(top, 1e-30)
        unsure = doubt.argmin(axis=0)
        probe = best.copy()
        probe[unsure, rows] = second[unsure, rows]
        for b, choice in enumerate((best, probe)):
            key = np.full(n, t + 1, np.uint64)
            for p in range(PARTS):
                key = mix(key * np.uint64(2 * width + 1) + choice[p].astype(np.uint64))
            # The last digits of a key name its table.
            keys[:, t, b] = key - key % np.uint64(TABLES) + np.uint64(t)
    return keys


def _owned(key: int, keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the pairs ``a, b`` that bucket ``key`` counts: it is the first one that they share.

    Pairs that share a bucket of an earlier table drop out there, most of them at the first.
    """
    table, left = key % TABLES, np.arange(len(a))
    for t in range(table):
        same = keys[a[left], t][:, :, None] == keys[b[left], t][:, None]
        left = left[~same.any(axis=(1, 2))]
    mine, other = keys[a[left], table], keys[b[left], table]
    shared = np.where((mine[:, :, None] == other[:, None]).any(axis=2), mine, np.iinfo(np.int64).max)
    return left[shared.min(axis=1) == key]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal-length float lists as a double matrix."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares of extreme vectors finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            keys = bucket_keys(_unit(_matrix(part["embedding"]))).view(np.int64).ravel()
            at = pa.array(np.arange(len(part) + 1) * TABLES * BUCKETS_EACH, pa.int32())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(at, pa.array(keys))],
                                             ["vec_id", "copies", "embedding", "keys"])


def _group_links(key: int, block: np.ndarray, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray,
                 keys: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links in one bucket, or between two of its blocks: ids, links counted here, smallest id reached."""
    unit = _unit(vectors)
    near = unit @ unit.T >= threshold
    if block.min() != block.max():
        near &= block[:, None] != block[None]
    np.fill_diagonal(near, False)
    linked = np.flatnonzero(near.any(axis=1))
    if not len(linked):
        return None
    near, ids, copies = near[np.ix_(linked, linked)], ids[linked], copies[linked]
    keys = keys[linked].reshape(len(linked), TABLES, BUCKETS_EACH)
    count = np.zeros(len(ids))
    a, b = np.nonzero(np.triu(near))
    for i in range(0, len(a), 100_000):
        x, y = a[i:i + 100_000], b[i:i + 100_000]
        own = _owned(int(key), keys, x, y)
        count += np.bincount(x[own], copies[y[own]], len(ids)) + np.bincount(y[own], copies[x[own]], len(ids))
    root = np.full(len(ids), -1, np.int64)
    for i in np.argsort(ids):
        if root[i] < 0:
            reached = fresh = np.arange(len(ids)) == i
            while fresh.any():
                fresh = near[fresh].any(axis=0) & ~reached
                reached = reached | fresh
            root[reached] = ids[i]
    return ids, count.astype(np.int64), root


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def groups(table: pa.Table, last: bool) -> tuple[list, pa.Table]:
            at = [table[c].to_numpy() for c in ("key", "low", "high")]
            new = np.flatnonzero(np.any([x[1:] != x[:-1] for x in at], axis=0)) + 1
            edges = [0, *new.tolist(), *([table.num_rows] if last else [])]
            columns = [at[0], *(table[c].to_numpy() for c in ("block", "vec_id", "copies")),
                       _matrix(table["embedding"].combine_chunks()),
                       table["keys"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)]
            found = [_group_links(columns[0][i], *(c[i:j] for c in columns[1:]), threshold)
                     for i, j in zip(edges[:-1], edges[1:], strict=True) if j - i > 1]
            return [f for f in found if f], table.slice(edges[-1])

        def batch_of(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                              ["vec_id", "n_links", "root"])
        for batch in batches:
            if batch.num_rows:
                new = pa.Table.from_batches([batch])
                found, held = groups(pa.concat_tables([held, new]) if held is not None else new, False)
                if found:
                    yield batch_of(found)
        if held is not None and held.num_rows:
            found, _ = groups(held, True)
            if found:
                yield batch_of(found)
    return run


def near_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Count each vector's neighbours of cosine ``threshold`` or more and group linked vectors.

    Takes ``vec_id, embedding`` (other columns are ignored) and returns one row per input row:
    ``vec_id, n_links, component_id, kept``; ``component_id`` is the smallest vec_id reachable and
    ``kept`` marks that vector. Cosines are computed in double precision for every pair that shares
    a bucket; at 0.95 a pair of 64 dimensions is missed about once in 20,000 times. Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing; vectors of different
    lengths don't link with each other. Rows with equal vectors are one class that counts as many
    links as it has rows.

    A bucket is compared in blocks, so tasks stay small; pairs are counted in the one bucket that
    owns them and are never written out.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors have equal bytes.
    rows = rows.withColumn("class", F.when(sound, F.sha2(F.to_json(F.struct(F.transform("embedding", lambda x: x + 0.0))), 256)))
    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    lengths = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    parts = [_class_links(classes.where(F.size("embedding") == n), threshold) for n in lengths]
    schema = "vec_id long, n_links long, root long"
    links = rows.sparkSession.createDataFrame([], schema)
    for part in parts:
        links = links.union(part)
    links = stored(links)
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = (classes.select("class", "copies", "vec_id")
             .join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left")
             .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
             .select("class", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")))
    return (rows.select("vec_id", "class").join(found, "class", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _class_links(classes: DataFrame, threshold: float) -> DataFrame:
    hashed = stored(classes.select("vec_id", "copies", "embedding").mapInArrow(
        _with_keys, "vec_id long, copies long, embedding array<double>, keys array<long>"))
    keys = hashed.select("vec_id", F.explode(F.array_distinct("keys")).alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK)
    members = (keys.join(shared, "key").withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
               # A block meets itself and every other block of its bucket.
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("key", "vec_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (members.join(hashed, "vec_id")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(_compare(threshold), "vec_id long, n_links long, root long"))
