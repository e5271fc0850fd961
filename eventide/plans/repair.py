"""The repair job: quarantined messages are mended where possible and sent again, once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.repair import mend
from eventide.plans.live import land
from eventide.schemas import BROKER_RECORD
from eventide.session import new_run_dir, subfolders
from eventide.streaming.publish import OUTLETS, Outlet, as_messages

OUTCOMES = "partition int, offset long, item int, outcome string, event_time timestamp, value string, id string, received string"


class MessageRepair:
    """The tables of the repair job, below one folder.

    ``outcomes`` says what became of every quarantined message, ``sent`` holds the messages that
    went out again and ``rejected`` those left for review. Each run adds one table to all three. The outcomes are
    stored first: a run that was cut off after that is finished by the next one, as decided.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def outcomes(self, outlet: Outlet) -> DataFrame:
        path = f"{self.folder}/outcomes/{outlet.topic}"
        runs = [f"{path}/{run}" for run in subfolders(self.spark, path)]
        return self.spark.read.schema(OUTCOMES).parquet(*runs) if runs else self.spark.createDataFrame([], OUTCOMES)

    def run(self, outlet: Outlet, quarantine: DataFrame, archive: DataFrame) -> None:
        """Mend the records of ``quarantine`` that no earlier run has seen.

        ``archive`` holds the topic's events that were counted; their ids are not sent again.
        """
        before, path = self.outcomes(outlet), f"{self.folder}/outcomes/{outlet.topic}"
        known = archive.select(F.col(outlet.id_column).alias("id")).union(before.where("outcome = 'sent'").select("id"))
        new = quarantine.join(before.select("partition", "offset"), ["partition", "offset"], "left_anti")
        if not new.isEmpty():
            mend(new, outlet, known).write.mode("overwrite").parquet(f"{path}/run-{len(subfolders(self.spark, path))}")
        for name, outcome, value in (("sent", "sent", "value"), ("rejected", "rejected", "received")):
            target = f"{self.folder}/{name}/{outlet.topic}"
            for run in sorted(set(subfolders(self.spark, path)) - set(subfolders(self.spark, target))):
                rows = self.spark.read.schema(OUTCOMES).parquet(f"{path}/{run}").where(F.col("outcome") == outcome)
                (as_messages(rows.select(F.col(value).alias("value"), "partition", "offset", "item"), outlet.topic)
                 .write.mode("overwrite").parquet(f"{target}/{run}"))


def message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each quarantined message of the three feeds, after mending and sending what could be sent."""
    job, parts = MessageRepair(spark, new_run_dir(spark, "repair")), []
    for table, outlet in zip(("order_feed", "activity_feed", "view_feed"), OUTLETS, strict=True):
        landed = land(spark, data_dir, table, outlet.schema)
        quarantine = spark.read.schema(BROKER_RECORD).parquet(f"{landed}/quarantine")
        job.run(outlet, quarantine, spark.read.schema(outlet.schema).parquet(f"{landed}/archive"))
        parts.append(job.outcomes(outlet).select(F.lit(outlet.topic).alias("topic"), "partition", "offset", "item", "outcome", "event_time", "value"))
    return parts[0].union(parts[1]).union(parts[2])
