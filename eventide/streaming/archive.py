"""Landing a feed as a typed table partitioned by event date, with a quarantine.

Two streaming queries read the same source: one writes decodable events with
an event time to the archive, the other writes every other record as it was
received to the quarantine. Both use the file sink, whose commit log makes each micro-batch
land exactly once, so a restarted stream never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.codec import decode_payload, payload_status
from eventide.functions.timeline import utc_day

RECORD = ("partition", "offset", "record_time")


def archive_rows(records: DataFrame, schema) -> DataFrame:
    src = records.withColumnRenamed("timestamp", "record_time")
    decoded = decode_payload(src, schema, keep=RECORD + ("key", "value", "topic", "timestampType"))
    return decoded.withColumn("status", payload_status("value", "timestamp"))


def start_archive(records: DataFrame, schema, archive: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the archive and quarantine queries over a stream of broker records."""
    rows = archive_rows(records, schema)
    fields = [f.name for f in schema.fields]
    good = rows.filter(F.col("status") == "ok").select(
        *RECORD, *fields, utc_day("timestamp").alias("event_date"))
    bad = rows.filter(F.col("status") != "ok").select(
        "key", "value", "topic", "partition", "offset", F.col("record_time").alias("timestamp"),
        "timestampType", F.col("status").alias("reason"))
    queries = []
    for df, path, name, parts in ((good, archive, "archive", ["event_date"]),
                                  (bad, quarantine_path, "quarantine", None)):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        if parts:
            w = w.partitionBy(*parts)
        if available_now:
            w = w.trigger(availableNow=True)
        queries.append(w.start())
    return queries
