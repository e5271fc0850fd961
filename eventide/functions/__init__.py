"""Column-level helpers: payload decoding/encoding and epoch-aligned time buckets."""

from eventide.functions.codec import (decode_payload, encode_record, payload_status,
                                      payload_text)
from eventide.functions.timeline import (floor_to, hour_start, minute_start, utc_day,
                                         whole_seconds)

__all__ = ["decode_payload", "encode_record", "payload_status", "payload_text",
           "floor_to", "hour_start", "minute_start", "utc_day", "whole_seconds"]
