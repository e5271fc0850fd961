"""The clean order table: each order once, with repaired values, and a reason for every other record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import payload_text
from eventide.operators.events import with_status
from eventide.operators.views import catalog_text_ids
from eventide.session import materialize

RECORD = ("partition", "offset")


def canonical(sent: Column, values: tuple[str, ...]) -> Column:
    """The value that ``sent`` spells but for outer spaces and the case of A to Z; null if none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.trim(sent), upper, lower)
    spelled = F.create_map(*[F.lit(x) for value in values for x in (value.lower(), value)])
    return F.try_element_at(spelled, plain)


def quoted_amount(value: str = "value") -> Column:
    """An amount sent as text, if it is a plain decimal number."""
    text = F.get_json_object(payload_text(value), "$.amount")
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))


def route_orders(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Every record of the order feed, decoded and repaired, with ``reason`` null for the rows to keep.

    An order counts by its first record (record time, partition, offset); the others are ``resent``.
    Records that are no order with an id and an event time carry what is missing. The catalog decides
    the category of known products.
    """
    rows = with_status(feed, schemas.ORDER)
    missing = F.when(F.col("status") != "ok", F.col("status")).when(F.col("order_id").isNull(), "no_order_id")
    amount = F.coalesce("amount", F.when(missing.isNull() & F.col("amount").isNull(), quoted_amount()))
    rows = materialize(rows.withColumn("missing", missing).withColumn("amount", amount))
    # The first records are found per order but joined by record, so an order resent a million times
    # gathers nowhere.
    first = (rows.where("missing is null").groupBy("order_id")
             .agg(F.min(F.struct("record_time", *RECORD)).alias("first")).select(*[f"first.{c}" for c in RECORD], F.lit(True).alias("kept")))
    catalog = catalog_text_ids(products)
    routed = rows.join(first, list(RECORD), "left").join(catalog, F.col("product_id") == F.col("pid"), "left")
    return routed.select(
        *RECORD, "record_time", "value", "order_id", "user_id", "product_id",
        F.coalesce("catalog_category", canonical(F.col("category"), schemas.CATEGORIES)).alias("category"), "amount",
        canonical(F.col("payment_method"), schemas.PAYMENT_METHODS).alias("payment_method"), "timestamp",
        F.coalesce("missing", F.when(F.col("kept").isNull(), "resent")).alias("reason"))
