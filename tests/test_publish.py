"""Published messages decode back to exactly the fields they were made from."""

import pytest
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode_payload
from eventide.plans import feeds

CASES = [("order_publish", "order_decode", schemas.ORDER, "order_id"),
         ("activity_publish", "activity_decode", schemas.ACTIVITY, "event_id"),
         ("product_view_publish", "product_view_decode", schemas.PRODUCT_VIEW, "view_id")]


@pytest.mark.parametrize("publish,decode,schema,id_col", CASES)
def test_round_trip(spark, sf001, publish, decode, schema, id_col):
    messages = getattr(feeds, publish)(spark, sf001)
    back = decode_payload(messages, schema, keep=("source_partition", "source_offset"))
    src = getattr(feeds, decode)(spark, sf001).filter(F.col(id_col).isNotNull())
    fields = [f.name for f in schema.fields]
    a = back.select(F.col("source_partition").alias("partition"),
                    F.col("source_offset").alias("offset"), *fields)
    assert a.count() == src.count()
    assert a.exceptAll(src).count() == 0 and src.exceptAll(a).count() == 0
    sample = messages.first().value
    assert all(f'"{f}"' in sample for f in fields)
