"""Broker-record tables made up for tests."""

import datetime as dt

from eventide.schemas import BROKER_RECORD


def feed(spark, payloads, start_offset=0, record_times=None, partition=0):
    """A broker-record table built from payload texts (None for a null value)."""
    base = dt.datetime(2026, 3, 14, 10, 0, 0)
    rows = []
    for i, p in enumerate(payloads):
        rt = record_times[i] if record_times else base + dt.timedelta(seconds=i)
        rows.append((None, None if p is None else p.encode("utf-8"), "t", partition,
                     start_offset + i, rt, 0))
    return spark.createDataFrame(rows, BROKER_RECORD)
