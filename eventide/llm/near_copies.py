"""Near-copy detection with compressed min-hash registers.

Every document is sketched by registers that keep only the leading-zero count and a few
mantissa bits of a minimum hash. Bands of equal registers propose candidates, a Jaccard estimate
corrected for accidental register collisions drops the hopeless ones, and the rest is confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored
from eventide.llm.words import mix, shingle_sets, slices, split_words

MANTISSA_BITS = 10
BANDS, ROWS = 42, 6
#: Standard deviations below the threshold at which an estimate still goes to confirmation.
SLACK = 5.0


def registers(shingles: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """``count`` registers for every non-empty set of 64-bit hashes, as 16-bit integers.

    Register ``j`` is the minimum of the set under the ``j``-th permutation, stored as a float with
    ten mantissa bits: its exponent is the leading-zero count. Each register sees the whole set;
    dealing the elements out to buckets would leave most of a short document's buckets empty.
    """
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    low = shingles.astype(np.uint32)
    out = np.empty((len(at) - 1, count), np.uint16)
    for j in range(count):
        x = (folded ^ seeds[2 * j]) * seeds[2 * j + 1]
        x ^= x >> np.uint32(15)
        x += low * seeds[2 * j]
        least = np.minimum.reduceat(x, at[:-1])
        bits = (least.astype(np.float32) + np.float32(1)).view(np.uint32)
        out[:, j] = (bits >> np.uint32(23 - MANTISSA_BITS)) - np.uint32(127 << MANTISSA_BITS)
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, less those expected to be equal for disjoint sets."""
    equal = (a == b).mean(axis=1)
    # Two minima of sets of n and m elements share a cell of relative width 2**-bits (0.72 of it
    # on average within an octave) with probability n m / (n + m)**2 times that width.
    n, m = size_a.astype(float), size_b.astype(float)
    chance = 0.72 * 2.0 ** -MANTISSA_BITS * n * m / np.maximum(n + m, 1) ** 2
    return (equal - chance) / (1 - chance)


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets, at = shingle_sets(split_words(part["text"], lower=True), shingle)
            sizes = np.diff(at)
            full = np.flatnonzero(sizes > 0)
            whole = np.zeros(part.num_rows, np.int64)
            signature = [None] * part.num_rows
            if len(full):
                # Equal sets have equal sums of scrambled elements.
                whole[full] = np.add.reduceat(mix(sets), at[full]).view(np.int64)
                regs = registers(sets, np.append(at[full], at[-1]), BANDS * ROWS)
                for i, r in zip(full, regs, strict=True):
                    signature[i] = r.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(whole), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"])
    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        regs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        rows = regs.reshape(-1, BANDS, ROWS).astype(np.uint64)
        key = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for j in range(ROWS):
            key = mix(key * np.uint64(31) + rows[:, :, j])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["doc_id"].to_numpy(), BANDS)), pa.array(key.reshape(-1).view(np.int64))],
            ["doc_id", "key"])


def _near_enough(threshold: float):
    slack = SLACK * (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series(estimated_jaccard(x, y, size_a.to_numpy(), size_b.to_numpy()) >= threshold - slack)
    return check


def _confirm(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b"):
            found = []
            seen: dict[int, np.ndarray] = {}
            b_sets, at = shingle_sets(split_words(batch["text_b"], lower=True), shingle)
            for i, a in enumerate(batch["a"].to_pylist()):
                if a not in seen:
                    seen[a] = shingle_sets(split_words(batch["text_a"].slice(i, 1), lower=True), shingle)[0]
                mine, other = seen[a], b_sets[at[i]:at[i + 1]]
                common = len(np.intersect1d(mine, other, assume_unique=True))
                found.append(100 * common >= percent * (len(mine) + len(other) - common))
            keep = pa.array(found, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])
    return run


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word shingles have a Jaccard index of ``percent``.

    Takes ``doc_id, text`` (more columns are ignored) and returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``; ``component_id`` is the smallest doc_id reachable
    over links, and ``kept`` marks that document. Letters A to Z are folded. A text with fewer
    words is one shingle; null and wordless texts have no shingle and no link. Rows that repeat a
    doc_id are one document for linking. An empty table gives an empty result.

    Copies with equal sets are one class from the start, so a group of exact copies costs one row
    per copy. In a bucket of equal bands every class meets the bucket's smallest member, and members
    that this leaves in different groups meet some of their neighbours. What is then still apart
    in a bucket is joined by its rare shingles, whatever the bucket's size. What can still be missed is
    a pair that no band brings together (3 in a million at 80 percent, more below) or whose
    estimate is ``SLACK`` deviations too low.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(
        _sketches(shingle), "doc_id long, n_shingles long, set_hash long, signature binary"))
    # Equal sets have equal signatures: one head stands for them all.
    heads = stored(sketches.where("signature is not null").groupBy("set_hash", "n_shingles")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    members = (sketches.where("signature is not null").select("doc_id", "set_hash", "n_shingles")
               .join(heads.select("set_hash", "n_shingles", F.col("doc_id").alias("b")), ["set_hash", "n_shingles"])
               .select(F.col("doc_id").alias("a"), "b").where("a <> b"))
    keys = heads.select("doc_id", "signature").mapInArrow(_band_keys, "doc_id long, key long")
    buckets = stored(keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1"))
    shared = stored(keys.join(buckets, "key"))
    # Texts travel once, and only those of documents with company. Both sides grow with the corpus.
    company = heads.join(shared.select("doc_id").distinct(), "doc_id").select("doc_id", "n_shingles", "signature")
    company = stored(docs.join(company.hint("merge"), "doc_id"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The candidate pairs ``a, b`` that hold on the full sets."""
        side = {s: company.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"size_{s}"),
                                  F.col("signature").alias(f"sig_{s}")) for s in "ab"}
        # Sizes alone bound the Jaccard index from above.
        likely = stored(pairs.join(side["a"], "a").join(side["b"], "b")
                        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
                        .where(_near_enough(percent / 100)("sig_a", "sig_b", "size_a", "size_b"))
                        .select("a", "b").distinct())
        texts = {s: company.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
        return stored(likely.join(texts["a"], "a").join(texts["b"], "b")
                      .mapInArrow(_confirm(shingle, percent), "a long, b long"))

    # Each document first meets the head it shares most buckets with. Copies mostly join their
    # group there, so few of the other pairs still lie between groups and need their texts read.
    heads_met = stored(shared.where("doc_id <> head").groupBy(F.col("head").alias("a"), F.col("doc_id").alias("b"))
                       .agg(F.count("*").alias("met")))
    closest = stored(heads_met.groupBy("b").agg(F.max(F.struct("met", (-F.col("a")).alias("low"))).alias("top"))
                     .select((-F.col("top.low")).alias("a"), "b"))
    links = confirmed(closest)
    others = heads_met.select("a", "b").join(closest, ["a", "b"], "left_anti")
    links = links.union(confirmed(_between_groups(others, connected_components(links))))
    groups = connected_components(links)
    links = links.union(confirmed(_neighbours(shared, groups).distinct()))
    groups = connected_components(links)
    # What is still apart is joined in full: no pair of a bucket is left out for its size.
    links = links.union(confirmed(_by_rare_shingles(company, shared, groups, shingle, percent)))
    groups = connected_components(links.union(members))
    return (sketches.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose documents are in different groups so far."""
    group = {s: groups.select(F.col("id").alias(s), F.col("component_id").alias(f"group_{s}")) for s in "ab"}
    return (pairs.join(group["a"], "a", "left").join(group["b"], "b", "left")
            .where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b"))


def _neighbours(shared: DataFrame, groups: DataFrame, reach: int = 8, part: int = 1000) -> DataFrame:
    """Pairs of bucket members that are not in the group of the bucket's head.

    Buckets are dealt into shares of about ``part`` members, so that no task orders a whole large
    bucket; in a share, each member meets the ``reach`` members after it.
    """
    label = groups.select(F.col("id").alias("doc_id"), "component_id")
    head = groups.select(F.col("id").alias("head"), F.col("component_id").alias("head_group"))
    loose = (shared.join(label, "doc_id", "left").join(head, "head", "left")
             .where("doc_id <> head and coalesce(component_id, doc_id) <> coalesce(head_group, head)")
             .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / part))))
    order = Window.partitionBy("key", "share").orderBy("doc_id")
    after = F.collect_list("doc_id").over(order.rowsBetween(1, reach))
    return (loose.select(F.col("doc_id").alias("a"), after.alias("others"))
            .select("a", F.explode("others").alias("b")))


def _open_documents(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, own_group`` of all documents in buckets whose members are in several groups."""
    label = groups.select(F.col("id").alias("doc_id"), "component_id")
    grouped = shared.join(label, "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component_id", "doc_id").alias("own_group"))
    several = (grouped.groupBy("key").agg(F.min("own_group").alias("low"), F.max("own_group").alias("high"))
               .where("low < high").select("key"))
    return grouped.join(several, "key").select("doc_id", "own_group").distinct()


def _shingle_rows(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets, at = shingle_sets(split_words(part["text"], lower=True), shingle)
            owner = np.repeat(np.arange(part.num_rows), np.diff(at))
            yield pa.RecordBatch.from_arrays(
                [*(part[c].take(pa.array(owner)) for c in ("doc_id", "own_group", "size")), pa.array(sets.view(np.int64))],
                ["doc_id", "own_group", "size", "item"])
    return run


def _by_rare_shingles(company: DataFrame, shared: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All pairs ``a, b`` of different groups that can still reach ``percent``, found by prefix filtering.

    Put the shingles of all documents in one order. The first shingle that two linked documents
    share has all their other common ones after it, so it stands early in both. Shingles that
    only one group has come first, as they join nothing, then the rarest: pages on one template
    meet by what they have besides the template.
    """
    items = (company.join(_open_documents(shared, groups), "doc_id")
             .select("doc_id", "own_group", F.col("n_shingles").alias("size"), "text")
             .mapInArrow(_shingle_rows(shingle), "doc_id long, own_group long, size long, item long"))
    spread = (items.groupBy("item").agg(F.count("*").alias("n"), F.min("own_group").alias("low"), F.max("own_group").alias("high"))
              .where("low < high").select("item", "n"))
    # ``rest`` counts a document's shingles from this one on: the most that a pair can share.
    later = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("item"))
    early = stored(items.join(spread, "item").withColumn("rest", F.row_number().over(later))
                   .where(F.col("rest") * 100 >= F.col("size") * percent).drop("n"))
    sides = {"a": early.where(F.col("rest") * (100 + percent) >= F.col("size") * 2 * percent), "b": early}
    sides = {s: df.select("item", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "own_group", "size", "rest")))
             for s, df in sides.items()}
    # Groups meet before their members do, so that a large group's members never meet each other.
    met = {s: df.groupBy("item", f"own_group_{s}").agg(F.min(f"size_{s}").alias(f"size_{s}"), F.max(f"rest_{s}").alias(f"rest_{s}"))
           for s, df in sides.items()}
    reachable = F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    between = (met["a"].join(met["b"], "item").where("own_group_a <> own_group_b").where(reachable)
               .select("item", "own_group_a", "own_group_b"))
    # The shorter document is ``a``.
    return (between.join(sides["a"], ["item", "own_group_a"]).join(sides["b"], ["item", "own_group_b"])
            .where("size_a <= size_b").where(reachable)
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())
