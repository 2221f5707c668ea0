"""Notes that let a job replace tables and be repeated after a stop at any point.

A job first saves what a table is to become, then notes that it is ready, replaces the
table, and notes that it is done.  A run that finds a table ready but not done starts by
replacing it from what was saved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dunning.sources import lake

SCHEMA = "step string"
READY, DONE = "ready", "done"


def note(spark: SparkSession, folder: str, step: str) -> None:
    spark.createDataFrame([(step,)], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/journal")


def unfinished(spark: SparkSession, folder: str) -> bool:
    """Whether an earlier run saved a table, but did not get to its end."""
    steps = [r["step"] for r in lake.read_parquet(spark, f"{folder}/journal", SCHEMA).collect()]
    return steps.count(READY) > steps.count(DONE)
