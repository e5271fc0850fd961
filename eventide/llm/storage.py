"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared state folder and read it from there.

    Later steps prune its columns and survive the loss of executors without repeating the work
    before it.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
