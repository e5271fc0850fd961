"""Decode JSON message payloads into typed columns, and encode rows back.

Decoding is permissive: a field of the wrong type becomes null while the
other fields are kept, unknown fields are ignored, and a payload that is not
one JSON object yields all-null fields. Event times are ISO-8601 instants
(an offset or ``Z``; no offset means UTC) or integer epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options: UTC for offset-less times, only full date-times count as such, and quoted
# "NaN"/"Infinity" are strings (so null for a numeric field), not numbers.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC", "allowNonNumericNumbers": "false",
                  "allowSingleQuotes": "false",
                  "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}

# Canonical encoding: every field written (nulls as JSON null), instants in
# UTC with all six fraction digits so that no precision is lost.
ENCODE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                  "ignoreNullFields": "false", "timeZone": "UTC"}

def payload_text(value: Column | str = "value") -> Column:
    """The message payload as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def only_object(text: Column, schema: T.DataType) -> Column:
    """An array with the object that ``text`` is, or null when it isn't exactly one object.

    The parser stops after the first value of a text. Read as the inside of an array, text behind
    the object is an error, and a second object shows as a second element.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), DECODE_OPTIONS)
    # The parsed array is bound to a variable so that it is computed once.
    return F.element_at(F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 1, a)), 1)


def decode_payload(df: DataFrame, schema: T.StructType, value: str = "value",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` against ``schema``: one typed column per field.

    ``keep`` names input columns carried in front of the decoded fields
    (for example the broker partition and offset).
    """
    # The parsed struct is expanded by a one-element generator: filters on
    # decoded fields cannot be pushed below it, so each payload is parsed once
    # (a plain projection would be copied into every pushed-down filter).
    return df.select(*keep, F.inline_outer(only_object(payload_text(value), schema)))


def payload_status(value: Column | str, event_time: Column | str) -> Column:
    """Why a record does or does not yield an event with an event time.

    'ok' when it does; 'no_payload' for a null, empty or blank value;
    'malformed' when the value is not one complete JSON object; else
    'no_event_time'. The object check parses the payload a second time, so
    it is evaluated only for records whose event time is null.
    """
    text = payload_text(value)
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    return (F.when(ts.isNotNull(), F.lit("ok"))
            .when(text.isNull() | text.rlike(r"^\s*$"), F.lit("no_payload"))
            .when(F.get(only_object(text, T.MapType(T.StringType(), T.StringType())), F.lit(0)).isNull(),
                  F.lit("malformed"))
            .otherwise(F.lit("no_event_time")))


def encode_record(*cols: str) -> Column:
    """One flat JSON object holding ``cols``, in canonical form."""
    return F.to_json(F.struct(*cols), ENCODE_OPTIONS)
