"""Learned models over the feeds, trained and applied with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeline import hour_start, utc_day
from eventide.schemas import CATEGORIES, DEVICES, EVENT_TYPES

USER_FEATURES = ("orders", "revenue", "order_days", "events", "sessions", "devices", "checkouts")


def user_features(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Per user: order and activity volumes (users of either feed, zeros where absent)."""
    o = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("orders"),
              F.sum(F.col("amount").try_cast("decimal(38,6)")).cast("double").alias("revenue"),
              F.count_distinct(utc_day("timestamp")).alias("order_days")))
    a = (activity.filter(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("events"),
              F.count_distinct("session_id").alias("sessions"),
              F.count_distinct("device").alias("devices"),
              F.count(F.when(F.col("event_type") == "checkout", 1)).alias("checkouts")))
    return o.join(a, "user_id", "full").fillna(0, list(USER_FEATURES))


def segment_users(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """k-means segments of users on log-scaled, standardized features.

    Volumes are heavy-tailed (one account can dominate), so each feature is
    log1p-scaled before standardizing; the clustering itself is Spark ML's
    distributed k-means with k-means|| seeding.
    """
    logged = features.select("user_id", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
                                          .alias(f"l_{c}") for c in USER_FEATURES],
                             *USER_FEATURES)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"l_{c}" for c in USER_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
               predictionCol="segment")])
    model = pipe.fit(logged)
    out = model.transform(logged)
    return out.select("user_id", F.col("segment").cast("int"), *USER_FEATURES)


def visit_prefix_features(activity: DataFrame, prefix_seconds: int = 60) -> DataFrame:
    """Per visit: what its first ``prefix_seconds`` show, and whether it later checks out.

    Visits that already checked out inside the prefix are left out: their
    outcome is known when the prediction would be made.
    """
    visits = activity.filter(F.col("session_id").isNotNull())
    start = visits.groupBy("session_id").agg(
        F.min("timestamp").alias("t0"),
        F.max(F.when(F.col("event_type") == "checkout", True).otherwise(False)).alias("label_b"))
    rows = visits.join(start, "session_id")
    in_prefix = F.col("timestamp") <= F.col("t0") + F.make_interval(secs=F.lit(prefix_seconds))
    def count(cond):
        return F.count(F.when(in_prefix & cond, 1))
    et, dev = F.col("event_type"), F.col("device")
    agg = rows.groupBy("session_id", "t0", "label_b").agg(
        count(F.lit(True)).alias("prefix_events"),
        *[count(et == e).alias(f"n_{e}") for e in EVENT_TYPES if e != "checkout"],
        count(~et.isin(*EVENT_TYPES) | et.isNull()).alias("n_other"),
        *[F.max(F.when(in_prefix & (dev == d), 1).otherwise(0)).alias(f"d_{d}") for d in DEVICES],
        count(et == "checkout").alias("prefix_checkouts"))
    return (agg.filter(F.col("prefix_checkouts") == 0)
            .withColumn("hour_of_day", F.expr("unix_seconds(t0) div 3600 % 24").cast("double"))
            .withColumn("label", F.col("label_b").cast("double")))


def propensity_model(visits: DataFrame, test_share: int = 5) -> DataFrame:
    """Logistic regression of 'reaches checkout' on the visit prefix; train and held-out metrics.

    Visits are split deterministically by a hash of the session id (one in
    ``test_share`` held out); every visit is used in one of the two parts.
    """
    cols = ["prefix_events"] + [f"n_{e}" for e in EVENT_TYPES if e != "checkout"] + [
        "n_other"] + [f"d_{d}" for d in DEVICES] + ["hour_of_day"]
    data = visits.withColumn("split", F.when(F.pmod(F.xxhash64("session_id"), F.lit(test_share))
                                             == 0, "test").otherwise("train"))
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for split in ("train", "test"):
        part = scored.filter(F.col("split") == split)
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"),
                         F.avg((F.col("prediction") == F.col("label")).cast("double"))
                         .alias("acc")).first()
        auc = evaluator.evaluate(part) if stats["n"] and 0 < (stats["pos"] or 0) < stats["n"] else None
        rows.append((split, int(stats["n"] or 0), int(stats["pos"] or 0), auc, stats["acc"]))
    return visits.sparkSession.createDataFrame(
        rows, "split string, visits long, positives long, auc double, accuracy double")


def hourly_category_series(orders: DataFrame) -> DataFrame:
    """Revenue per canonical category and UTC hour, zero for hours without orders."""
    per = (orders.filter(F.col("category").isin(*CATEGORIES))
           .groupBy("category", hour_start("timestamp").alias("hour_start"))
           .agg(F.sum(F.col("amount").try_cast("decimal(38,6)")).cast("double").alias("revenue")))
    lo, hi = orders.agg(F.min(hour_start("timestamp")), F.max(hour_start("timestamp"))).first()
    spark = orders.sparkSession
    grid = spark.createDataFrame([(c,) for c in CATEGORIES], "category string").select(
        "category", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 HOUR")))
        .alias("hour_start"))
    return grid.join(per, ["category", "hour_start"], "left").fillna(0.0, ["revenue"])


LAGS = (1, 2, 3, 24)


def forecast_next_hour(orders: DataFrame, holdout_hours: int = 24) -> DataFrame:
    """Next-hour revenue per category from a linear model on recent hours.

    Features are the revenue 1, 2, 3 and 24 hours earlier plus the category;
    the model is trained on all but the last ``holdout_hours`` and its mean
    absolute error on those is reported next to each forecast.
    """
    series = hourly_category_series(orders)
    w = Window.partitionBy("category").orderBy("hour_start")
    feats = series
    for lag in LAGS:
        feats = feats.withColumn(f"lag{lag}", F.lag("revenue", lag).over(w))
    for c in CATEGORIES:
        feats = feats.withColumn(f"is_{c}", (F.col("category") == c).cast("double"))
    cols = [f"lag{lag}" for lag in LAGS] + [f"is_{c}" for c in CATEGORIES]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    last = feats.agg(F.max("hour_start")).first()[0]
    cut = F.lit(last) - F.make_interval(hours=F.lit(holdout_hours))
    usable = feats.dropna(subset=cols)
    train = usable.filter(F.col("hour_start") <= cut)
    test = usable.filter(F.col("hour_start") > cut)
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features",
                                                         labelCol="revenue")]).fit(train)
    mae = (model.transform(test).agg(F.avg(F.abs(F.col("prediction") - F.col("revenue"))))
           .first()[0])
    # Features of the hour after the last one: lag k is the revenue k-1 hours before it.
    nxt = series.withColumn("back", ((F.unix_seconds(F.lit(last)) -
                                      F.unix_seconds("hour_start")) / 3600).cast("int") + 1)
    wide = nxt.filter(F.col("back").isin(*LAGS)).groupBy("category").pivot(
        "back", list(LAGS)).agg(F.first("revenue"))
    for lag in LAGS:
        wide = wide.withColumnRenamed(str(lag), f"lag{lag}")
    for c in CATEGORIES:
        wide = wide.withColumn(f"is_{c}", (F.col("category") == c).cast("double"))
    out = model.transform(wide.fillna(0.0, [f"lag{lag}" for lag in LAGS]))
    return out.select("category",
                      (F.lit(last) + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                      F.col("prediction").alias("forecast_revenue"),
                      F.col("lag1").alias("last_hour_revenue"),
                      F.lit(mae).cast("double").alias("holdout_mae"))
