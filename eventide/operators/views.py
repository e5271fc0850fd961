"""Product-view analytics and their joins with orders and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeline import utc_day
from eventide.operators.ranking import bounded_broadcast, rank_within
from eventide.operators.recommendations import baskets, purchases
from eventide.session import materialize


def view_summary(views: DataFrame) -> DataFrame:
    w = F.window("timestamp", "5 minutes")
    return views.groupBy(w.alias("w"), "category", "device").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "category", "device", "views", "viewers")


def referrer_source(referrer):
    """Host of a referrer URI, lower-cased; 'direct' when absent, 'other' when not a URI."""
    after = F.expr("substr(referrer, instr(referrer, '://') + 3)")
    host = F.lower(F.regexp_extract(after, r"^[^/?#]*", 0))
    return (F.when(referrer.isNull(), F.lit("direct"))
            .when(F.instr(referrer, "://") > 0, host).otherwise(F.lit("other")))


def top_referrers_daily(views: DataFrame, k: int = 5) -> DataFrame:
    per = views.groupBy(utc_day("timestamp").alias("day"),
                        referrer_source(F.col("referrer")).alias("source")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    return rank_within(per, ["day"], "views", k).select(
        "day", F.col("rank").cast("int"), "source", "views", "viewers")


def catalog_text_ids(products: DataFrame) -> DataFrame:
    """Catalog keyed by the decimal text of product_id, as payloads carry it."""
    return products.select(F.col("product_id").cast("string").alias("pid"),
                           F.col("category").alias("catalog_category"))


def top_viewed_daily(views: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per = (views.filter(F.col("product_id").isNotNull())
           .groupBy(utc_day("timestamp").alias("day"), "product_id")
           .agg(F.count(F.lit(1)).alias("views")))
    top = rank_within(per, ["day"], "views", k)
    cat = bounded_broadcast(catalog_text_ids(products))
    return top.join(cat, top.product_id == cat.pid, "left").select(
        "day", F.col("rank").cast("int"), "product_id", "catalog_category", "views")


def view_to_order_daily(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day and product: views, orders, distinct viewers, viewers who also ordered.

    Each feed is combined once per (day, product, user) and materialized; the
    counts and the viewer-buyer match both read that aggregate.
    """
    def per_user(events: DataFrame) -> DataFrame:
        return (events.filter(F.col("product_id").isNotNull())
                .groupBy(utc_day("timestamp").alias("day"), "product_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    v, o = materialize(per_user(views)), materialize(per_user(orders))
    vc = v.groupBy("day", "product_id").agg(F.sum("n").alias("views"),
                                            F.count("user_id").alias("viewers"))
    oc = o.groupBy("day", "product_id").agg(F.sum("n").alias("orders"))
    keys = ["day", "product_id", "user_id"]
    conv = (v.filter(F.col("user_id").isNotNull())
            .join(o.filter(F.col("user_id").isNotNull()).select(*keys), keys, "left_semi")
            .groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("converted")))
    j = vc.join(oc, ["day", "product_id"], "full").join(conv, ["day", "product_id"], "left")
    j = j.fillna(0, ["views", "orders", "viewers", "converted"])
    return j.select("day", "product_id", F.col("views").cast("long"),
                    F.col("orders").cast("long"), "viewers", "converted",
                    F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers"))
                    .cast("double").alias("conversion"))


def also_viewed(views: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each catalog product, the ``k`` others that share most of its viewers.

    Similarity is the number of common viewers over the number of viewers of either product; of
    equally similar ones the smaller id comes first. However often somebody looks, they add one
    basket of at most the catalog's size. Its pairs are counted in the task that reads it, so what is
    shuffled is bounded by pairs of products, not by views.
    """
    held = materialize(baskets(purchases(views, products)).withColumnRenamed("bought", "viewed"))
    viewers = held.select(F.explode("viewed").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"))
    # The baskets are sorted, so each pair comes once, smaller id first.
    common = (held.select(F.posexplode("viewed").alias("at", "a"), "viewed")
              .select("a", F.explode(F.expr("slice(viewed, at + 2, size(viewed))")).alias("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_viewers")))
    alike = (common.join(viewers.select(F.col("product_id").alias("a"), F.col("viewers").alias("of_a")), "a")
             .join(viewers.select(F.col("product_id").alias("b"), F.col("viewers").alias("of_b")), "b")
             .withColumn("similarity", F.col("common_viewers") / (F.col("of_a") + F.col("of_b") - F.col("common_viewers"))))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("similar_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("similar_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "similar_product_id")
    return (alike.select(both.alias("pair"), "common_viewers", "similarity").select("pair.*", "common_viewers", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "similar_product_id", "common_viewers", "similarity"))
