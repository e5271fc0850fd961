"""Mending quarantined messages so that they can be sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codec import decode_payload, encode_record, only_object, payload_text
from eventide.operators.quality import json_type
from eventide.streaming.publish import Outlet

PLACE = ("partition", "offset", "item")


def split_items(records: DataFrame) -> DataFrame:
    """One row for each element of a payload that is a JSON array, else one for the record.

    ``item`` is the element's position and ``text`` the element if it is an object. A record that is no
    array, or an empty one, has its whole payload as ``text`` of item 0.
    """
    text = payload_text("value")
    elements = F.transform(F.get(only_object(text, T.ArrayType(T.VariantType())), F.lit(0)),
                           lambda v: F.when(json_type(v) == "object", F.to_json(v)))
    items = F.when(F.size(elements) > 0, elements).otherwise(F.array(text))
    return records.select("partition", "offset", F.col("timestamp").alias("record_time"), text.alias("received"),
                          F.posexplode(items).alias("item", "text"))


def mend(records: DataFrame, outlet: Outlet, known: DataFrame) -> DataFrame:
    """Decide for each message in quarantined ``records`` whether it is sent again, and as what.

    ``known`` has the ids (column ``id``) that were counted or sent before. A message without an id is
    'rejected'. Of those that share an id the first one is 'sent', unless the id is known; the
    others are 'known'. A missing event time becomes the time of the record.
    """
    rows = decode_payload(split_items(records), outlet.schema, value="text", keep=(*PLACE, "record_time", "received"))
    rows = rows.withColumn("id", F.col(outlet.id_column)).withColumn("timestamp", F.coalesce("timestamp", "record_time"))
    place = F.struct("record_time", *PLACE)
    first = (rows.where("id is not null").groupBy("id").agg(F.min(place).alias("first"))
             .join(known.select("id"), "id", "left_anti"))
    outcome = F.when(F.col("id").isNull(), "rejected").when(place == F.col("first"), "sent").otherwise("known")
    sent = F.col("outcome") == "sent"
    return rows.join(first, "id", "left").withColumn("outcome", outcome).select(
        *PLACE, "outcome", F.when(sent, F.col("timestamp")).alias("event_time"),
        F.when(sent, encode_record(*outlet.schema.names)).alias("value"), "id", "received")
