"""Mix sources to target weights with whole blocks, in DataFrame functions only.

Each source is cut into hashed blocks. How often its blocks are drawn follows from its target; a
splitting tree then deals the exact number of draws of every source to the output shards, each
split by a multivariate hypergeometric draw, as if all draws had been shuffled and cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.llm.words import WORD_PATTERN

MOST_PASSES = 3


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the total size out by weight: ``source, source_size`` in, ``weight, target`` added.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on. No target exceeds
    three times its source; what that cuts off is shared among the others by weight. The table has
    one row per source, so ordering it whole is cheap.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % MOST_PASSES + 1)
    tightest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(0, Window.unboundedFollowing)
    # With the tightest sources held at their limit, the level of the rest is highest exactly
    # where the first source stays below its limit.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (ranked.withColumn("most", F.col("source_size") * MOST_PASSES).withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """Marked items among ``drawn`` of ``total`` items, ``marked`` of which are marked.

    Inverts the distribution at ``uniform``. Weights start from 1 at the mode and follow from their
    neighbours by ratios, so large counts neither overflow nor vanish.
    """
    low = F.greatest(F.lit(0), drawn + marked - total)
    high = F.least(drawn, marked)
    mode = F.least(high, F.greatest(low, F.floor((drawn + 1) * (marked + 1) / (total + 2)))).cast("long")

    def scan(first: Column, last: Column, ratio, at: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))

        def step(a: Column, k: Column) -> Column:
            total_so_far = a["sum"] + a["w"]
            return F.struct((a["w"] * ratio(k)).alias("w"), total_so_far.alias("sum"),
                            F.when((a["k"] < 0) & (total_so_far > at), k).otherwise(a["k"]).alias("k"))
        return F.aggregate(F.sequence(first, last), start, step)

    def up(k: Column) -> Column:
        return ((marked - k) * (drawn - k)).cast("double") / F.greatest(F.lit(1.0), ((k + 1) * (total - marked - drawn + k + 1)).cast("double"))

    def down(k: Column) -> Column:
        return (k * (total - marked - drawn + k)).cast("double") / ((marked - k + 1) * (drawn - k + 1)).cast("double")

    upper = scan(mode, high, up, F.lit(-1.0))["sum"]
    lower = scan(mode, low, down, F.lit(-1.0))["sum"] - 1
    at = uniform * (upper + lower)
    chosen = F.when(at < upper, scan(mode, high, up, at)["k"]).otherwise(scan(mode, low, down, at - upper + 1)["k"])
    return F.when(chosen < 0, mode).otherwise(chosen).cast("long")


def shard_quotas(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal every source's draws to the shards: ``source, draws`` in, ``source, upto`` out.

    ``upto[s]`` is the number of the source's draws that go to the shards 0 to ``s``. Each node of
    the tree holds one array of source quotas and sends half of its shards' draws to the left.
    """
    node = (draws.groupBy().agg(F.array_sort(F.collect_list(F.struct("source", "draws"))).alias("all"))
            .select("all", F.transform("all", lambda s: s["draws"]).alias("quota"),
                    F.lit(0).alias("shard"), F.lit(shards).alias("width")))
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, q: a + q)
        left_width = F.floor(F.col("width") / 2).cast("int")
        begin = F.struct(total.alias("total"), F.floor(total * left_width / F.col("width")).cast("long").alias("drawn"),
                         F.array().cast("array<bigint>").alias("left"))

        def split(a: Column, q: Column) -> Column:
            uniform = F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), F.col("width"), F.size(a["left"])), F.lit(1 << 52)) / F.lit(float(1 << 52))
            k = hypergeometric(a["total"], q, a["drawn"], uniform)
            # One-element array: the draw is evaluated once, then used twice.
            return F.element_at(F.transform(F.array(k), lambda k: F.struct(
                (a["total"] - q).alias("total"), (a["drawn"] - k).alias("drawn"),
                F.concat(a["left"], F.array(k)).alias("left"))), 1)
        halves = node.withColumn("left", F.aggregate("quota", begin, split)["left"]).withColumn("left_width", left_width)
        node = halves.select("all", F.explode(F.when(F.col("width") == 1, F.array(
            F.struct("quota", "shard", "width"))).otherwise(F.array(
                F.struct(F.col("left").alias("quota"), "shard", F.col("left_width").alias("width")),
                F.struct(F.zip_with("quota", "left", lambda q, x: q - x).alias("quota"),
                         (F.col("shard") + F.col("left_width")).alias("shard"),
                         (F.col("width") - F.col("left_width")).alias("width"))))).alias("n")).select("all", "n.*")
    each = node.select("shard", F.explode(F.arrays_zip("all", "quota")).alias("s")).select(
        F.col("s.all.source").alias("source"), "shard", F.col("s.quota").alias("quota"))
    upto = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    return (each.withColumn("upto", upto).groupBy("source")
            .agg(F.array_sort(F.collect_list(F.struct("shard", "upto"))).alias("ends"))
            .select("source", F.transform("ends", lambda e: e["upto"]).alias("upto")))


def mix_sources(docs: DataFrame, size: str, key: str = "doc_id", shards: int = 8,
                blocks: int = 1024, seed: int = 0) -> DataFrame:
    """Decide how often each row enters the mix and in which shards.

    ``docs`` has ``source``, the bigint column ``size`` and ``key``; other columns pass through,
    except ``source_size``, ``target`` and ``copies``, which are replaced. ``copies`` lists the
    shard of each copy, is empty for rows left out and has three entries at most. Null keys,
    sources and repeated rows are allowed (null is a source of its own); rows with equal keys share
    their fate. A source's taken size differs from its target by less than its smallest block left
    out. The result depends on keys, sizes and ``seed`` alone, so reruns agree.
    """
    # The columns given travel as one struct, so that no name can clash.
    docs = docs.drop("source_size", "target", "copies").select(
        F.struct("*").alias("row"), "source", F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(blocks)).cast("int").alias("block"))
    parts = stored(docs.groupBy("source", "block").agg(F.sum("size").alias("size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")))
    # A source's blocks in a random order; as many full passes as fit, then the blocks that still fit.
    order = F.struct(F.xxhash64(F.lit(seed + 1), "source", "block").alias("order"), "block", "size")
    passes = F.when(F.col("source_size") > 0, F.least(F.lit(MOST_PASSES), F.floor(F.col("target") / F.col("source_size")))).otherwise(0).cast("int")
    room = F.col("target") - F.col("passes") * F.col("source_size")

    def taken(candidates, room: Column) -> Column:
        """The candidates that still fit, in their order, and the room they leave."""
        return F.aggregate(candidates, F.struct(room.alias("room"), F.array().cast("array<int>").alias("blocks")),
                           lambda a, p: F.when((p["size"] > 0) & (p["size"] <= a["room"]), F.struct(
                               (a["room"] - p["size"]).alias("room"),
                               F.concat(a["blocks"], F.array(p["block"])).alias("blocks"))).otherwise(a))
    plan = (parts.groupBy("source").agg(F.array_sort(F.collect_list(order)).alias("parts"))
            .withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s")
            .withColumn("passes", passes)
            # Random blocks fill most of the room; the largest that still fit close it.
            .withColumn("random", F.when(F.col("passes") < MOST_PASSES, taken("parts", room * 0.8)))
            .withColumn("rest", F.sort_array(F.transform(
                F.filter("parts", lambda p: ~F.array_contains("random.blocks", p["block"])),
                lambda p: F.struct(p["size"].alias("size"), p["block"].alias("block"))), asc=False))
            .withColumn("extra", F.coalesce(F.concat("random.blocks", taken("rest", F.col("random.room") + room * 0.2)["blocks"]),
                                            F.array().cast("array<int>")))
            .drop("random", "rest")
            .withColumn("draws", (F.size("parts") * F.col("passes") + F.size("extra")).cast("long")))
    plan = stored(plan)
    quotas = shard_quotas(plan.select("source", "draws"), shards, seed).withColumnRenamed("source", "s")
    drawn = (plan.join(quotas, F.col("s").eqNullSafe(F.col("source"))).drop("s")
             .select("source", "source_size", "target", "passes", "extra", "upto", F.size("parts").alias("n"),
                     F.posexplode("parts").alias("at", "part"))
             .withColumn("last", F.array_position("extra", F.col("part.block"))))
    numbers = F.concat(
        F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.col("passes") - 1, F.lit(0))),
                                                lambda p: (p * F.col("n") + F.col("at")).cast("long"))).otherwise(F.array().cast("array<bigint>")),
        F.when(F.col("last") > 0, F.array(F.col("passes") * F.col("n") + F.col("last") - 1)).otherwise(F.array().cast("array<bigint>")))
    shard_of = F.transform(numbers, lambda d: F.size(F.filter("upto", lambda u: u <= d)))
    drawn = stored(drawn.select(F.col("source").alias("s"), F.col("part.block").alias("b"), "source_size", "target",
                                shard_of.alias("copies")))
    return (docs.select("row", "source", "block")
            .join(drawn, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
            .select("row.*", "source_size", "target", "copies"))


def mixed_rows(mixed: DataFrame, key: str = "doc_id", seed: int = 0, slices: int = 64) -> DataFrame:
    """One row for every copy, with its ``shard`` (replaced if there), in random order within slices of each shard."""
    kept = [F.col(f"`{c}`") for c in mixed.columns if c not in ("copies", "shard")]
    return (mixed.select(F.struct(*kept).alias("row"), F.col(key).alias("key"), F.posexplode("copies").alias("copy", "shard"))
            .withColumn("place", F.xxhash64(F.lit(seed + 2), "key", "copy"))
            .withColumn("slice", F.pmod("place", F.lit(slices)))
            .repartition("shard", "slice").sortWithinPartitions("shard", "slice", "place").select("row.*", "shard"))
