"""Event and summary schemas, each declared once.

Ids are strings because producers send them as JSON integers or strings;
money is a double; event times are UTC instants.
"""

from pyspark.sql import types as T

_S, _D, _TS, _L = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw broker record as a Kafka source (or a recorded topic dump) delivers it.
BROKER_RECORD = _struct(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S),
                        ("partition", T.IntegerType()), ("offset", _L),
                        ("timestamp", _TS), ("timestampType", T.IntegerType()))

ORDER = _struct(("order_id", _S), ("user_id", _S), ("product_id", _S), ("category", _S),
                ("amount", _D), ("payment_method", _S), ("timestamp", _TS))

ACTIVITY = _struct(("event_id", _S), ("user_id", _S), ("session_id", _S), ("event_type", _S),
                   ("device", _S), ("location", _S), ("timestamp", _TS))

PRODUCT_VIEW = _struct(("view_id", _S), ("user_id", _S), ("product_id", _S), ("category", _S),
                       ("device", _S), ("referrer", _S), ("timestamp", _TS))

ORDER_SUMMARY = _struct(("window_start", _TS), ("window_end", _TS), ("category", _S),
                        ("payment_method", _S), ("total_revenue", _D), ("order_count", _L))

ACTIVITY_SUMMARY = _struct(("window_start", _TS), ("window_end", _TS), ("user_id", _S),
                           ("device", _S), ("location", _S), ("event_count", _L),
                           ("session_start", _TS), ("session_end", _TS),
                           ("session_duration_seconds", _L))

VIEW_SUMMARY = _struct(("window_start", _TS), ("window_end", _TS), ("category", _S),
                       ("device", _S), ("views", _L))

VISIT = _struct(("session_id", _S), ("user_id", _S), ("first_event", _TS), ("last_event", _TS),
                ("duration_seconds", _L), ("events", _L), ("reached_checkout", T.BooleanType()),
                ("logged_out", T.BooleanType()))

CHECKOUT_ALERT = _struct(("partition", T.IntegerType()), ("offset", _L), ("user_id", _S), ("session_id", _S),
                         ("checkout_time", _TS))

# Grouping keys of the summaries (window_start stands for the window).
ORDER_SUMMARY_KEYS = ("window_start", "category", "payment_method")
ACTIVITY_SUMMARY_KEYS = ("window_start", "user_id", "device", "location")
VIEW_SUMMARY_KEYS = ("window_start", "category", "device")

# Canonical value domains the producers send.
CATEGORIES = ("Electronics", "Clothing", "Groceries", "Books", "Beauty")
PAYMENT_METHODS = ("card", "wallet", "cod")
EVENT_TYPES = ("login", "search", "add_to_cart", "checkout", "logout")
DEVICES = ("mobile", "desktop", "tablet")
